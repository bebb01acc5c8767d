"""Backend failures in batch inference, and plan properties of the core jobs."""

import tempfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from galecast.operators import inference
from galecast.operators.inference import wrap_response
from galecast.plans import jobs
from galecast.plans.batch import Pipeline
from galecast.sources.readers import read_storm_shards
from tests.conftest import rows_of


class FlakyBackend:
    """Made-up model stand-in: fails on prompts containing 'boom', echoes others."""

    def generate(self, prompts, options=None):
        if any("boom" in p for p in prompts):
            raise RuntimeError("service unavailable")
        return [wrap_response(p.upper()) for p in prompts]


class ShortBackend:
    """Made-up stand-in that drops an answer, which the operator must not accept."""

    def generate(self, prompts, options=None):
        return [wrap_response("x")] * (len(prompts) - 1)


class JunkBackend:
    """Made-up stand-in returning unparseable or non-boolean answers."""

    def generate(self, prompts, options=None):
        return ["{not json" if i % 2 else wrap_response("Yes.") for i, _ in enumerate(prompts)]


def _prompts(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, prompt string")


def test_one_row_per_input_with_failure_status(spark):
    df = _prompts(spark, ["a", "boom", None, "b"]).repartition(1)
    out = inference.generate_text(df, "prompt", FlakyBackend(), batch_size=1, retries=1).orderBy("id").collect()
    assert [r.generated_text for r in out] == ["A", None, None, "B"]
    assert out[1].generation_status.startswith("RuntimeError")
    assert out[2].generation_status == "SKIPPED"


def test_wrong_answer_count_is_a_failure(spark):
    out = inference.generate_text(_prompts(spark, ["a", "b", "c"]), "prompt", ShortBackend(),
                                  batch_size=8, retries=0).collect()
    assert len(out) == 3
    assert all(r.generated_text is None and r.generation_status.startswith("ValueError") for r in out)


def test_bool_answers_are_strict(spark):
    out = inference.generate_bool(_prompts(spark, ["a", "b"]), "prompt", JunkBackend(), "flag").collect()
    assert [r.flag for r in out] == [None, None]


def test_embedding_status(spark):
    class Widths:
        def embed(self, texts, dim, task_type=None):
            return [None if t == "none" else [1.0] * (dim if t == "ok" else dim - 1) for t in texts]

    df = _prompts(spark, ["ok", "short", "none"])
    out = {r.prompt: r.embedding_status for r in inference.generate_embedding(df, "prompt", Widths(), dim=8).collect()}
    assert out == {"ok": "SUCCESS", "short": "INVALID_DIMENSION", "none": "FAILED"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_has_no_python_and_pushes_filters(spark, root):
    plan = _plan(Pipeline(spark, root).profile)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan
    assert "GreaterThanOrEqual(shard_year,1950)" in plan


def test_profile_reads_each_feed_once(spark, root):
    plan = _plan(Pipeline(spark, root).profile)
    for feed in ("hail_reports", "tornado_reports", "wind_reports"):
        assert sum("FileScan" in line and feed in line for line in plan.splitlines()) == 1


def test_year_partitioned_store_prunes_shards(spark, root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/events"
    jobs.Tables(spark, root).storm_events().write.partitionBy("shard_year").parquet(folder)
    df = read_storm_shards(spark, folder, 2000, 2001)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(shard_year" in plan
    assert df.select("shard_year").distinct().count() == 2
    full = jobs.Tables(spark, root).storm_shards(2000, 2001)
    assert df.count() == full.count()


def test_search_plan_uses_bounded_window(spark, root):
    plan = _plan(jobs.all_pairs_similar_counties(spark, root))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_offline_answers_are_those_of_the_rules(spark, root):
    fields = ["risk_score", "risk_tier", "confidence_level", "primary_hazard", "premium_factor"]
    key = ["county_fips", "county_name", "state"]
    answers = jobs.ai_risk_classifications(spark, root)
    assert rows_of(answers, key + fields) == rows_of(jobs.rule_risk_classifications(spark, root), key + fields)
    flags = ["is_abnormal_activity", "should_alert_customers", "has_increasing_risk"]
    alerts = jobs.alert_triggers(spark, root)
    assert rows_of(alerts, key + flags) == rows_of(jobs.rule_alert_triggers(spark, root), key + flags)
    assert {r.answered_by for r in answers.select("answered_by").distinct().collect()} == {"RULES"}


def test_report_closes_with_commentary(spark, root):
    texts = [r.risk_assessment_text for r in jobs.territory_assessment_text(spark, root).collect()]
    assert texts and all("\nCommentary: County: " in t for t in texts)


class _Task:
    """Stands in for a DataFrame and hands back the function that its tasks would run."""

    schema, columns = StructType().add("text", "string"), ["text"]

    def mapInPandas(self, run, schema):
        return run


def test_a_task_holds_few_answers_at_once():
    texts = pd.DataFrame({"text": [f"hail {i}" for i in range(1000)]})
    fields = [StructField("v", ArrayType(DoubleType())), StructField("_error", StringType())]
    run = inference._map_backend(_Task(), "text", fields, inference.HashingEmbeddingBackend().embed, 64, 0)
    parts = list(run([texts]))
    assert max(map(len, parts)) == inference.HELD_ROWS
    assert pd.concat(parts)["text"].tolist() == texts["text"].tolist()


def test_text_answers_are_handed_on_in_parts():
    texts = pd.DataFrame({"text": [f"Summarise.\n\nhail {i}" for i in range(600)]})
    fields = [StructField("answer", StringType()), StructField("_error", StringType())]
    run = inference._map_backend(_Task(), "text", fields, inference.ExtractiveTextBackend().generate, 16, 0)
    parts = list(run([texts]))
    assert [len(p) for p in parts] == [256, 256, 88]
    assert pd.concat(parts)["answer"].tolist() == [wrap_response(f"hail {i}") for i in range(600)]


def test_long_texts_reach_python_in_small_parts(spark):
    # Made-up texts of 5,000 characters.
    texts = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 5000).alias("text"))

    def sizes(parts):
        for part in parts:
            yield pd.DataFrame({"size": [part["text"].str.len().sum()]})

    facts = StructType.fromDDL("words long")
    for job in (lambda: inference.batch_typed_generation(texts, inference.TextFactsBackend(), "{text}", facts),
                lambda: inference.batch_document_generation(texts, inference.ExtractiveTextBackend(), "{text}"),
                lambda: inference.batch_document_embedding(texts, inference.HashingEmbeddingBackend(), 8)):
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
        job()
        held = [r["size"] for r in texts.mapInPandas(sizes, "size long").collect()]
        assert sum(held) == 4000 * 5000 and max(held) < 5_000_000
