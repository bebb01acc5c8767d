"""What the prompts say, and jobs whose results are estimates or comparisons."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from galecast.config import KEY
from galecast.operators import text
from galecast.operators.history import event_impact, hazard_name
from galecast.plans import jobs
from galecast.plans.batch import Pipeline
from galecast.sources.tables import VersionedTable
from galecast.streaming import reports as streams
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def profile(spark, root):
    return Pipeline(spark, root).profile.cache()


def test_assessment_prompts_state_their_facts(profile):
    rows = text.assessment_prompts(text.risk_narrative_prep(profile), rubric="my own rubric").collect()
    assert rows
    for r in rows:
        assert r.underwriting_prompt.startswith("my own rubric")
        assert r.risk_context in r.underwriting_prompt and "75 years" in r.underwriting_prompt
        assert "2025" in r.underwriting_prompt
        assert r.risk_summary in r.monitoring_prompt and "75 years" in r.monitoring_prompt
        assert f"{r.current_activity_level} reports" in r.monitoring_prompt
        assert f"{r.current_severe_threats} severe" in r.monitoring_prompt
        assert r.risk_summary in r.comparative_prompt and r.comparative_prompt.count(r.state) >= 2


def test_prompts_without_facts_are_null(profile):
    prep = text.risk_narrative_prep(profile).limit(3).withColumns(
        {"risk_context": F.lit(None).cast("string"), "risk_summary": F.lit(None).cast("string")})
    for r in text.assessment_prompts(prep).collect():
        assert r.underwriting_prompt is r.monitoring_prompt is r.comparative_prompt is None


def test_classification_prompts_state_their_facts(profile):
    rows = text.classification_prompts(profile, rubric="my own rubric").collect()
    assert len(rows) == profile.count()
    for r in rows:
        if r.prompt is not None:
            assert r.prompt.startswith("my own rubric") and r.volatility_category in r.prompt
            assert f"events {r.total_historical_events};" in r.prompt
            assert f"activity {r.current_activity_level} reports" in r.prompt


def test_alert_prompts_are_for_active_counties(profile):
    rows = text.alert_conditions(profile, rubric="my own rubric").collect()
    assert len(rows) == profile.where("current_activity_level > 0").count() > 0
    for r in rows:
        for prompt in (r.abnormal_activity_prompt, r.customer_alert_prompt, r.increasing_risk_prompt):
            assert prompt.startswith("my own rubric") and prompt.endswith("Answer TRUE or FALSE.")
        assert f"{r.current_activity_level} reports" in r.abnormal_activity_prompt
        assert f"{r.current_severe_threats} severe" in r.customer_alert_prompt


def test_damage_quantiles_come_near_the_exact_ones(spark, root):
    damage = defaultdict(list)
    events = jobs.Tables(spark, root).storm_shards().where("cz_fips_code IS NOT NULL")
    for r in event_impact(events).select(hazard_name().alias("hazard"), "damage").collect():
        damage[r.hazard].append(r.damage)
    found = jobs.approx_damage_quantiles_by_type(spark, root).collect()
    assert {r.hazard: r.events for r in found} == {h: len(d) for h, d in damage.items()}
    for r in found:
        ranked = sorted(damage[r.hazard])
        for value, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            at = math.ceil(share * len(ranked)) - 1
            assert ranked[max(at - 1 - len(ranked) // 1000, 0)] <= value <= ranked[min(at + 1 + len(ranked) // 1000,
                                                                                   len(ranked) - 1)]


def test_active_counties_come_near_the_exact_numbers(spark, root):
    out = jobs.approx_active_counties_by_state_day(spark, root)
    exact = {(r.state, r.report_date): r.n for r in Pipeline(spark, root).reports.groupBy("state", "report_date").agg(
        F.count_distinct("county").alias("n")).collect()}
    name = next(c for c in out.columns if c not in ("state", "report_date", "reports"))
    for r in out.collect():
        want = exact[r["state"], r["report_date"]]
        assert abs(r[name] - want) <= max(1, 0.05 * want)


def test_zone_changes_are_the_differences_of_two_profiles(spark, root, profile):
    def zones(rows):
        return {tuple(r[k] for k in KEY): r.preliminary_risk_classification for r in rows.collect()}

    old, new = zones(Pipeline(spark, root, jobs.PREVIOUS_AS_OF).profile), zones(profile)
    changes = {tuple(r[k] for k in KEY): (r.old_zone, r.new_zone, r.old_priority, r.new_priority)
               for r in jobs.zone_changes_between_runs(spark, root).collect()}
    for county in old.keys() | new.keys():
        if old.get(county) != new.get(county):
            assert changes[county][:2] == (old.get(county), new.get(county))
    assert all(c[0] != c[1] or c[2] != c[3] for c in changes.values())


def test_streamed_replies_equal_the_batch_table(spark, root, tmp_path):
    out = streams.stream_model_reply_upsert(spark, jobs.Tables(spark, root).path("model_replies"),
                                            str(tmp_path / "table"), str(tmp_path / "progress"))
    assert rows_of(out) == rows_of(jobs.latest_model_outputs(spark, root).select(out.columns))
    assert VersionedTable(spark, str(tmp_path / "table" / "latest")).read().count() == out.count()


def test_hashed_search_ranks_by_word_overlap(spark, root):
    vectors = {tuple(r[k] for k in KEY): r.embedding for r in
               jobs.hashed_text_embeddings(spark, root).where("kind = 'risk'").collect()}
    keys = sorted(vectors)
    for r in jobs.hashed_similar_counties(spark, root).collect():
        query = next(k for k in keys if k[1:] == (r.query_county_name, r.query_state))
        other = (r.similar_county_fips, r.similar_county_name, r.similar_county_state)
        if sum(k[1:] == query[1:] for k in keys) == 1:
            assert r.similarity_score == pytest.approx(sum(a * b for a, b in zip(vectors[query], vectors[other])), abs=1e-9)
