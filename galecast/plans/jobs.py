"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (``storm_events.parquet``, ``hail_reports.parquet``, ...) and returns
the job's result as a DataFrame at the default clock.

Jobs whose result later jobs build on replace a stored table of their name
(``StageTables``) and return it as read back; all others are lazy.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galecast.config import DEFAULT_AS_OF, KEY
from galecast.operators import (
    answers as on_demand, forecasts, history, inference, losses, places, precedents, profile, replies, reports, rules, text,
    vectors, verification)
from galecast.plans.batch import Pipeline
from galecast.sources.readers import Tables
from galecast.sources.tables import StageTables

PREVIOUS_AS_OF = datetime(2025, 4, 15, tzinfo=timezone.utc)

# When stored model answers are looked over for a refresh.
REFRESH_TIME = datetime(2025, 5, 12, tzinfo=timezone.utc)


def _p(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> Pipeline:
    return Pipeline(spark, root, as_of)


def _stage(spark: SparkSession, root: str, name: str, result: DataFrame) -> DataFrame:
    return StageTables(spark, root).replace(name, result)


# Storm history ---------------------------------------------------------------

def load_storm_shards(spark, root):
    return Tables(spark, root).storm_shards()


def historical_risk_master(spark, root):
    return _stage(spark, root, "historical_risk_master", _p(spark, root).history)


def calendar_damage_trends(spark, root):
    return history.calendar_damage_trends(_p(spark, root).history)


def county_history_summary(spark, root):
    return _p(spark, root).history_summary


def storm_data_quality(spark, root):
    return history.storm_data_quality(Tables(spark, root).storm_events())


def costliest_storm_events(spark, root):
    return history.costliest_storm_events(Tables(spark, root).storm_shards())


def hazard_type_yearly_trends(spark, root):
    return history.hazard_type_yearly_trends(Tables(spark, root).storm_shards())


def county_seasonality(spark, root):
    return history.county_seasonality(_p(spark, root).history)


def casualty_summary_by_state_year(spark, root):
    return history.casualty_summary_by_state_year(Tables(spark, root).storm_shards())


def county_event_type_mix(spark, root):
    return history.county_event_type_mix(_p(spark, root).history)


def conflicting_storm_events(spark, root):
    return history.conflicting_storm_events(Tables(spark, root).storm_events())


def county_identity_audit(spark, root):
    return history.county_identity_audit(Tables(spark, root).storm_shards())


def approx_damage_quantiles_by_type(spark, root):
    return history.approx_damage_quantiles_by_type(Tables(spark, root).storm_shards())


def loss_return_periods(spark, root):
    return history.loss_return_periods(_p(spark, root).history)


def county_loss_costs(spark, root):
    return losses.county_loss_costs(_p(spark, root).history)


def heavy_loss_forecast(spark, root):
    return forecasts.heavy_loss_forecast(_p(spark, root).history)


def storm_loss_occurrences(spark, root):
    return losses.storm_loss_occurrences(corrected_storm_events(spark, root))


def corrected_storm_events(spark, root):
    return history.corrected_storm_events(Tables(spark, root).storm_shards(), _scratch(spark, "corrected-events"))


def unusual_hazard_combinations(spark, root):
    return history.unusual_hazard_combinations(_p(spark, root).history)


# Report feeds ----------------------------------------------------------------

def load_report_feeds(spark, root):
    return _p(spark, root).reports


REPORT_MASTER_VIEW = [
    "report_type", "timestamp", "report_date", "severity_measure", "severity_category", "county", "state",
    "latitude", "longitude", "report_quality_score", "from_social_media", "previous_event_time",
    "local_event_density", "part_of_storm_system", "hours_since_report", "last_updated_timestamp",
]


def event_reports_master(spark, root):
    """The main columns of the report table; the stored table keeps every feed column too."""
    return _stage(spark, root, "event_reports_master", _p(spark, root).report_master).select(*REPORT_MASTER_VIEW)


def recent_report_summary(spark, root):
    return reports.recent_report_summary(_p(spark, root).report_master)


def report_feed_quality(spark, root):
    t = Tables(spark, root)
    return reports.report_feed_quality(t.hail(), t.tornado(), t.wind())


def daily_report_counts(spark, root):
    return reports.daily_report_counts(_p(spark, root).reports)


def storm_system_chains(spark, root):
    return reports.storm_system_chains(_p(spark, root).reports)


def grid_cell_hotspots(spark, root):
    return reports.grid_cell_hotspots(_p(spark, root).report_master)


def approx_active_counties_by_state_day(spark, root):
    return reports.approx_active_counties_by_state_day(_p(spark, root).reports)


def report_county_match_audit(spark, root):
    p = _p(spark, root)
    return reports.report_county_match_audit(p.report_master, p.history)


def report_county_repair(spark, root):
    p = _p(spark, root)
    return places.report_county_repair(p.reports, p.history)


def storm_clusters(spark, root):
    return places.storm_clusters(_p(spark, root).reports)


def storm_precedents(spark, root):
    return precedents.storm_precedents(
        _p(spark, root).aged_reports, corrected_storm_events(spark, root), _scratch(spark, "precedents"))


# County profile --------------------------------------------------------------

def enriched_location_master(spark, root):
    return _stage(spark, root, "enriched_location_master", _p(spark, root).profile)


def county_activity_normalized(spark, root):
    p = _p(spark, root)
    return profile.county_activity_normalized(p.history_summary, p.report_master)


def state_risk_rollup(spark, root):
    return profile.state_risk_rollup(_p(spark, root).profile)


def top_damage_counties_by_state(spark, root):
    return profile.top_damage_counties_by_state(_p(spark, root).history_summary)


def state_peer_comparison(spark, root):
    return profile.state_peer_comparison(_p(spark, root).profile)


def zone_changes_between_runs(spark, root):
    return profile.zone_changes_between_runs(
        _p(spark, root, PREVIOUS_AS_OF).profile, _p(spark, root).profile)


def sample_counties(spark, root, fraction: float = 0.5):
    return profile.sample_counties(_p(spark, root).profile, fraction).select(
        "county_fips", "county_name", "state", "preliminary_risk_classification", "total_historical_damage")


# Text, rules -----------------------------------------------------------------

def risk_narrative_prep(spark, root):
    return _stage(spark, root, "risk_narrative_prep", _p(spark, root).narrative_prep)


def assessment_prompts(spark, root):
    return _stage(spark, root, "assessment_prompts", _p(spark, root).prompts)


def classification_prompts(spark, root):
    return _stage(spark, root, "classification_prompts", _p(spark, root).classification_prompts)


def alert_conditions(spark, root):
    return _stage(spark, root, "alert_conditions", _p(spark, root).alert_conditions)


def alert_priority_summary(spark, root):
    return text.alert_priority_summary(_p(spark, root).alert_conditions)


def risk_bands(spark, root):
    return rules.risk_bands(_p(spark, root).profile)


def rule_risk_classifications(spark, root):
    return _p(spark, root).rule_classifications


def rule_alert_triggers(spark, root):
    return _p(spark, root).rule_alerts


def territory_evaluation(spark, root):
    return rules.territory_evaluation(_p(spark, root).profile)


def rules_prediction_synthesis(spark, root):
    """Rule-based predictions, with the rule-written territory report as the narrative."""
    p = _p(spark, root)
    return _stage(spark, root, "rules_prediction_synthesis", rules.rules_prediction_synthesis(p.profile, as_of=p.as_of))


def rule_territory_commentary(spark, root):
    return rules.rule_territory_commentary(_p(spark, root).profile)


def territory_assessment_text(spark, root, backend=None):
    """The rule-written report, closed by a text model's commentary on the county."""
    p = _p(spark, root)
    answers = inference.risk_narratives_generated(p.prompts, backend or inference.ExtractiveTextBackend())
    return rules.territory_assessment_text(
        p.profile, answers.select(*KEY, F.col("risk_assessment_text").alias("commentary")))


# Checks against the record ---------------------------------------------------

def report_event_links(spark, root):
    p = _p(spark, root)
    return verification.report_event_links(p.reports, p.shards)


def seasonal_activity_anomalies(spark, root):
    p = _p(spark, root)
    return verification.seasonal_activity_anomalies(p.profile, p.shards, p.as_of)


def risk_zone_backtest(spark, root):
    return verification.risk_zone_backtest(_p(spark, root).history)


def model_answer_audit(spark, root):
    return verification.model_answer_audit(latest_model_outputs(spark, root), _p(spark, root).rule_classifications)


def stale_model_answers(spark, root, now: datetime = REFRESH_TIME):
    p = _p(spark, root)
    return on_demand.stale_model_answers(latest_model_outputs(spark, root), p.history, p.reports, now)


# Model replies ---------------------------------------------------------------

def reply_texts(spark, root):
    return replies.reply_texts(Tables(spark, root).model_replies())


def reply_classifications(spark, root):
    return replies.reply_classifications(reply_texts(spark, root))


def reply_alert_flags(spark, root):
    return replies.reply_alert_flags(reply_texts(spark, root))


def latest_model_outputs(spark, root):
    return replies.latest_model_outputs(reply_texts(spark, root))


def prediction_synthesis(spark, root):
    return _stage(spark, root, "prediction_synthesis", replies.prediction_synthesis(
        _p(spark, root).profile, latest_model_outputs(spark, root)))


def incremental_model_refresh(spark, root, backend=None, answers: str | None = None, sample: float = 1.0):
    """The prediction table from stored replies and, where none is usable, new model answers.

    ``answers`` names the folder that keeps new answers from run to run;
    without it, the run starts from the stored replies alone. Without a
    backend, the rules answer. ``sample`` is the share of counties to take, for trial runs.
    """
    p, work = _p(spark, root), StageTables(spark, root, _scratch(spark, "model-refresh"))
    profile_rows = work.replace("profile", profile.sample_counties(p.profile, sample))
    typed, alerts = text.classification_prompts(profile_rows), text.alert_conditions(profile_rows, p.as_of)
    if backend is None:
        typed, alerts = inference.with_rule_classification(typed), inference.with_rule_alerts(alerts)
    prompts = on_demand.county_prompts(
        text.assessment_prompts(text.risk_narrative_prep(profile_rows), p.as_of), typed, alerts)
    out = on_demand.refresh_predictions(
        profile_rows, work.replace("prompts", prompts),
        work.replace("replies", on_demand.settled_replies(reply_texts(spark, root))),
        on_demand.AnswerStore(spark, answers or f"{work.root}/answers"), backend or inference.ExtractiveTextBackend())
    return _stage(spark, root, "incremental_model_refresh", out)


def prediction_synthesis_with_monitoring(spark, root):
    out = replies.prediction_synthesis(_p(spark, root).profile, latest_model_outputs(spark, root),
                                       include_monitoring=True)
    return out.select("county_fips", "county_name", "state", "risk_narrative", "risk_score",
                      "has_abnormal_activity", "customer_alert_needed", "current_activity_level",
                      "monitoring_status")


def reply_failure_summary(spark, root):
    return replies.reply_failure_summary(Tables(spark, root).model_replies())


# Vectors ---------------------------------------------------------------------

def context_embedding_status(spark, root):
    return vectors.context_embedding_status(Tables(spark, root).profile_vectors())


def vector_quality_summary(spark, root):
    return vectors.vector_quality_summary(Tables(spark, root).profile_vectors())


def _searchable(spark, root):
    return vectors.complete_embeddings(Tables(spark, root).profile_vectors(), _p(spark, root).narrative_prep)


def complete_embeddings(spark, root):
    return _stage(spark, root, "complete_embeddings", _searchable(spark, root))


def similar_counties(spark, root):
    return vectors.similar_counties(Tables(spark, root).search_requests(),
                                    _searchable(spark, root))


def all_pairs_similar_counties(spark, root):
    return vectors.all_pairs_similar_counties(_searchable(spark, root))


def approx_similar_counties(spark, root):
    return vectors.approx_similar_counties(_searchable(spark, root))


def similarity_groups(spark, root):
    return vectors.similarity_groups(_searchable(spark, root))


def vector_neighbours(spark, root):
    return vectors.vector_neighbours(Tables(spark, root).vectors())


def hashed_text_embeddings(spark, root):
    return vectors.hashed_text_embeddings(_p(spark, root).narrative_prep)


def hashed_similar_counties(spark, root):
    return vectors.hashed_similar_counties(Tables(spark, root).search_requests(),
                                           _p(spark, root).narrative_prep)


# Model stages with the offline backends --------------------------------------

def _sampled(p: Pipeline, sample: float) -> Pipeline:
    """The pipeline with only a repeatable share of its counties in the profile and all that follows from it."""
    p.profile = profile.sample_counties(p.profile, sample)
    return p


def risk_narratives_generated(spark, root, backend=None, sample: float = 1.0):
    out = inference.risk_narratives_generated(
        _sampled(_p(spark, root), sample).prompts, backend or inference.ExtractiveTextBackend())
    return _stage(spark, root, "risk_narratives_generated", out)


def monitoring_alerts_generated(spark, root, backend=None, sample: float = 1.0):
    out = inference.monitoring_alerts_generated(
        _sampled(_p(spark, root), sample).prompts, backend or inference.ExtractiveTextBackend())
    return _stage(spark, root, "monitoring_alerts_generated", out)


def ai_risk_classifications(spark, root, backend=None, sample: float = 1.0):
    """Model classifications; without a backend, the rules' answers, marked so in ``answered_by``."""
    prompts = _sampled(_p(spark, root), sample).classification_prompts
    if backend is None:
        prompts = inference.with_rule_classification(prompts)
    out = inference.ai_risk_classifications(prompts, backend or inference.ExtractiveTextBackend())
    return _stage(spark, root, "ai_risk_classifications",
                  out.withColumn("answered_by", F.lit("MODEL" if backend else "RULES")))


def alert_triggers(spark, root, backend=None, sample: float = 1.0):
    """Model alert answers; without a backend, the rules' answers, marked so in ``answered_by``."""
    conditions = _sampled(_p(spark, root), sample).alert_conditions
    if backend is None:
        conditions = inference.with_rule_alerts(conditions)
    out = inference.alert_triggers(conditions, backend or inference.ExtractiveTextBackend())
    return _stage(spark, root, "alert_triggers", out.withColumn("answered_by", F.lit("MODEL" if backend else "RULES")))


def risk_embeddings(spark, root, backend=None, sample: float = 1.0):
    return _stage(spark, root, "risk_embeddings", inference.risk_embeddings(
        _sampled(_p(spark, root), sample).narrative_prep, backend or inference.HashingEmbeddingBackend()))


def context_embeddings(spark, root, backend=None, sample: float = 1.0):
    return _stage(spark, root, "context_embeddings", inference.context_embeddings(
        _sampled(_p(spark, root), sample).narrative_prep, backend or inference.HashingEmbeddingBackend()))


# What the offline model can tell about a text.
TEXT_FACTS = "first_sentence string, words long, has_numbers boolean"


def batch_typed_generation(spark, root, backend=None, schema: str = TEXT_FACTS):
    """Typed answers about every document, in the columns of ``schema``."""
    return inference.batch_typed_generation(
        Tables(spark, root).documents(), backend or inference.TextFactsBackend(), "Answer with a JSON object that "
        "has these fields of the text below: " + schema + "\n\n{text}", StructType.fromDDL(schema))


def batch_document_generation(spark, root, backend=None):
    return inference.batch_document_generation(
        Tables(spark, root).documents(), backend or inference.ExtractiveTextBackend(),
        "Summarise the following document.\n\n{text}")


def batch_document_embedding(spark, root, backend=None):
    return inference.batch_document_embedding(
        Tables(spark, root).documents(), backend or inference.HashingEmbeddingBackend())


# Stateful and streaming jobs; they write under the session's checkpoint folder ----

def _scratch(spark, name):
    from galecast.session import scratch_path
    return scratch_path(spark, name)


def append_storm_shard(spark, root, shard_year: int = 2025):
    """Store the history without ``shard_year``, then fold that shard in."""
    t = Tables(spark, root)
    store = _scratch(spark, "history-store")
    events = t.storm_events()
    history.build_history_store(spark, store, events.where(F.col("shard_year") != shard_year))
    out = history.append_storm_shard(spark, store, events.where(F.col("shard_year") == shard_year),
                                     shard_year)
    return out.select(*history.APPEND_COLUMNS)


def nightly_risk_refresh(spark, root, use_replies: bool = False):
    from galecast.plans.nightly import nightly_risk_refresh as refresh

    return refresh(spark, root, _scratch(spark, "nightly"), use_replies=use_replies)


def latest_model_outputs_table(spark, root):
    """The latest-output table built by upserting all stored replies into a keyed table."""
    return replies.upsert_latest_outputs(spark, _scratch(spark, "latest-outputs"),
                                         Tables(spark, root).model_replies())


def _report_stream(spark, root, max_files=None):
    from galecast.streaming.reports import report_stream

    t = Tables(spark, root)
    return report_stream(spark, t.path("hail_reports"), t.path("tornado_reports"),
                         t.path("wind_reports"), max_files)


def stream_standardized_reports(spark, root):
    from galecast.streaming import reports as s

    d = _scratch(spark, "stream-reports")
    out = s.stream_standardized_reports(_report_stream(spark, root), f"{d}/table", f"{d}/checkpoint")
    return out.select("report_type", "timestamp", "report_date", "severity_measure", "severity_unit",
                      "county", "state", "severity_category", "report_quality_score")


def stream_county_activity_upsert(spark, root):
    from galecast.streaming import reports as s

    d = _scratch(spark, "stream-activity")
    return s.stream_county_activity_upsert(_report_stream(spark, root), f"{d}/table", f"{d}/checkpoint")


def stream_daily_grid_density(spark, root):
    from galecast.streaming import reports as s

    d = _scratch(spark, "stream-grid")
    return s.stream_daily_grid_density(_report_stream(spark, root), f"{d}/table", f"{d}/checkpoint")


def stream_county_activity_30d(spark, root):
    from galecast.streaming import reports as s

    d = _scratch(spark, "stream-30d")
    return s.stream_county_activity_30d(_report_stream(spark, root), f"{d}/table", f"{d}/checkpoint")


def stream_storm_system_sessions(spark, root):
    from galecast.streaming import reports as s

    d = _scratch(spark, "stream-sessions")
    return s.stream_storm_system_sessions(_report_stream(spark, root), f"{d}/table", f"{d}/checkpoint")


def stream_alert_escalations(spark, root):
    from galecast.streaming import reports as s

    d = _scratch(spark, "stream-escalations")
    return s.stream_alert_escalations(_report_stream(spark, root), f"{d}/table", f"{d}/checkpoint")


def stream_model_reply_upsert(spark, root):
    from galecast.streaming import reports as s

    d = _scratch(spark, "stream-replies")
    return s.stream_model_reply_upsert(spark, Tables(spark, root).path("model_replies"),
                                       f"{d}/table", f"{d}/checkpoint")
