"""The nightly rebuild: every stage table in dependency order at one clock.

Each stage is published under ``<output>/as_of=<clock>/input=<mark>/<route>/<stage>`` only
once complete (written to staging, then renamed), and every later stage reads
the published table, so the lineage of one stage never reaches back through
the others. A run that stops part-way and is started again with the same
clock, output and route skips the stages already published and resumes at
the first missing one. The mark stands for the input files, so a run on other
or changed input builds every stage anew.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from galecast.config import DEFAULT_AS_OF
from galecast.operators import history, profile, replies, reports, rules, text, vectors
from galecast.sources.readers import Tables
from galecast.sources.tables import committed, content_mark, path_exists, publish

SYNTHESIS_COLUMNS = [
    "county_fips", "county_name", "state", "risk_score", "risk_tier", "has_abnormal_activity",
    "customer_alert_needed", "total_historical_damage", "recent_5yr_damage",
    "current_activity_level", "synthesis_timestamp",
]


class StageRunner:
    """Publishes named stage tables under one run folder, reusing those already there."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.staging = f"{self.run_dir}/_staging"
        self.ran: list[str] = []

    def stage(self, name: str, build) -> DataFrame:
        final = f"{self.run_dir}/{name}"
        if path_exists(self.spark, final) and committed(self.spark, final):
            return self.spark.read.parquet(final)
        self.ran.append(name)
        return publish(self.spark, build(), final, self.staging)


INPUTS = ["storm_events", "hail_reports", "tornado_reports", "wind_reports", "profile_vectors", "model_replies"]


def run_folder(output: str, as_of: datetime, mark: str, use_replies: bool) -> str:
    stamp = as_of.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output.rstrip('/')}/as_of={stamp}/input={mark}/{'replies' if use_replies else 'rules'}"


def nightly_risk_refresh(spark: SparkSession, data_root: str, output: str,
                         as_of: datetime = DEFAULT_AS_OF, use_replies: bool = False) -> DataFrame:
    """Rebuild all stage tables for ``as_of`` and return the prediction table."""
    t = Tables(spark, data_root)
    mark = content_mark(spark, [t.path(name) for name in INPUTS])
    run = StageRunner(spark, run_folder(output, as_of, mark, use_replies))
    hist = run.stage("historical_risk_master",
                     lambda: history.historical_risk_master(t.storm_shards(), as_of))
    master = run.stage("event_reports_master", lambda: reports.event_reports_master(
        reports.load_report_feeds(t.hail(), t.tornado(), t.wind()), as_of))
    prof = run.stage("enriched_location_master", lambda: profile.enriched_location_master(
        history.county_history_summary(hist, as_of), master, as_of))
    prep = run.stage("risk_narrative_prep", lambda: text.risk_narrative_prep(prof))
    run.stage("assessment_prompts", lambda: text.assessment_prompts(prep, as_of))
    run.stage("classification_prompts", lambda: text.classification_prompts(prof))
    cond = run.stage("alert_conditions", lambda: text.alert_conditions(prof, as_of))
    run.stage("complete_embeddings", lambda: vectors.complete_embeddings(t.profile_vectors(), prep))
    if use_replies:
        latest = run.stage("latest_model_outputs", lambda: replies.latest_model_outputs(
            replies.reply_texts(t.model_replies())))
        synth = run.stage("prediction_synthesis",
                          lambda: replies.prediction_synthesis(prof, latest, as_of))
    else:
        run.stage("rule_risk_classifications", lambda: rules.rule_risk_classifications(prof))
        run.stage("rule_alert_triggers", lambda: rules.rule_alert_triggers(cond))
        synth = run.stage("rules_prediction_synthesis",
                          lambda: rules.rules_prediction_synthesis(prof, as_of=as_of))
    return synth.select(*SYNTHESIS_COLUMNS)
