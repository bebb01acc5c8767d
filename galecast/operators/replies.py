"""Stored language-model replies: text extraction, typed parsing, latest answers, synthesis.

Replies arrive as provider JSON. Parsing uses Spark's VARIANT type
(``try_parse_json``), so malformed or truncated replies become NULL without a
Python parser, and value types are checked exactly (a quoted number is not
a number).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DoubleType, FractionalType, IntegralType, LongType,
    StringType, StructType, TimestampType)

from galecast.config import DEFAULT_AS_OF, KEY
from galecast.functions.columns import as_of_lit, strip_ws
from galecast.sources.tables import AppendLog, VersionedTable

TEXT_PATH = "$.candidates[0].content.parts[0].text"
ALERT_TASKS = ["abnormal_activity", "customer_alert", "increasing_risk"]
NO_THREAT_STATUS = "No current threats"

# What a model answers to a classification prompt.
CLASSIFICATION = (StructType().add("risk_score", LongType()).add("risk_tier", StringType())
                  .add("confidence_level", DoubleType()).add("primary_hazard", StringType())
                  .add("premium_factor", DoubleType()))

LATEST_COLUMNS = [*KEY, "task", "reply_id", "requested_at", "text", "attempts"]

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FLOAT_TYPES = ["DOUBLE", "FLOAT"]


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session read JSON objects that repeat a key, as other JSON readers do; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strict_json(text):
    """A text's JSON value as a variant; NULL unless the whole text is one JSON value.

    Spark's parser stops after the first value. So the text is read as the
    first of two array elements and as the only member of an object: a text
    that goes on after its value can close one of them early, not both.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    member = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    second, third = (F.try_variant_get(pair, f"$[{i}]", "variant") for i in (1, 2))
    whole = (F.to_json(second) == '"end"') & third.isNull() & member.isNotNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def _vtype(node):
    return F.schema_of_variant(node)


def _is_number(node):
    t = _vtype(node)
    return t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")


def _is_integer(node):
    """A number without a fractional part, however it is written (70, 70.0 and 7e1 alike)."""
    value = F.try_variant_get(node, "$", "double")
    return _is_number(node) & (value == F.floor(value))


def response_text(response="response", as_written: bool = False):
    """The text of the first part of the first candidate; NULL unless it is a JSON string.

    ``as_written`` returns the JSON value itself (a string keeps its quotes
    and escapes), as a plain JSON subscript of the response would.
    """
    node = F.try_variant_get(strict_json(F.col(response)), TEXT_PATH, "variant")
    if as_written:
        return F.when(node.isNotNull() & (_vtype(node) != "VOID"), F.to_json(node))
    return F.when(_vtype(node) == "STRING", F.try_variant_get(node, "$", "string"))


def with_reply_status(replies: DataFrame) -> DataFrame:
    """Adds the extracted ``text`` and ``reply_status`` to reply rows, keeping every column."""
    accept_repeated_keys(replies.sparkSession)
    parsed = strict_json(F.col("response"))
    failed = (F.coalesce(F.length("status"), F.lit(0)) > 0) | F.col("response").isNull()
    out = replies.withColumn("text", response_text())
    status = (F.when(failed, "FAILED").when(parsed.isNull(), "UNREADABLE")
              .when(F.col("text").isNull(), "EMPTY").otherwise("OK"))
    return out.withColumn("reply_status", status)


def reply_texts(replies: DataFrame) -> DataFrame:
    """Every reply with its extracted text and a success/failure status."""
    return with_reply_status(replies).select("reply_id", "task", *KEY, "requested_at", "text",
                                             "reply_status")


def typed_value(node, kind: DataType):
    """A variant as a column of type ``kind``; NULL where the JSON value is of another kind.

    Whole numbers fit integer types however they are written, and no text is
    taken for a number. Dates and timestamps are read from text. Structs and
    arrays are checked member by member.
    """
    name = _vtype(node)
    value = F.try_variant_get(node, "$", "string" if isinstance(kind, (DateType, TimestampType)) else (
        "array<variant>" if isinstance(kind, (ArrayType, StructType)) else kind.simpleString()))
    if isinstance(kind, IntegralType):
        return F.when(_is_integer(node), value)
    if isinstance(kind, FractionalType):
        return F.when(_is_number(node), value)
    if isinstance(kind, StringType):
        return F.when(name == "STRING", value)
    if isinstance(kind, BooleanType):
        return F.when(name == "BOOLEAN", value)
    if isinstance(kind, (DateType, TimestampType)):
        return F.when(name == "STRING", value.try_cast(kind))
    if isinstance(kind, ArrayType):
        return F.when(name.startswith("ARRAY"), F.transform(value, lambda x: typed_value(x, kind.elementType)))
    if isinstance(kind, StructType):
        members = [typed_value(F.try_variant_get(node, f"$['{f.name}']", "variant"), f.dataType).alias(f.name)
                   for f in kind.fields]
        return F.when(name.startswith("OBJECT"), F.struct(*members))
    raise ValueError(f"answers can't hold values of type {kind.simpleString()}")


def typed_answer(text, schema: StructType):
    """A text's JSON object as a struct of ``schema``; NULL unless the whole text is one JSON object."""
    return typed_value(strict_json(strip_ws(F.col(text))), schema)


def classification_fields(text="text"):
    """Typed classification fields of a JSON object reply text."""
    answer = typed_answer(text, CLASSIFICATION)
    return {"parsed": answer.isNotNull(), **{f: answer[f] for f in CLASSIFICATION.names}}


def reply_classifications(texts: DataFrame) -> DataFrame:
    """Classification replies parsed into typed fields; wrong kinds become NULL."""
    f = classification_fields()
    return texts.where(F.col("task") == "classification").select(
        "reply_id", *KEY, "requested_at", *[v.alias(k) for k, v in f.items()]
    )


def strict_bool(text="text"):
    """TRUE / FALSE (any case, edge white space ignored); anything else NULL."""
    t = F.lower(strip_ws(F.col(text)))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def reply_alert_flags(texts: DataFrame) -> DataFrame:
    return texts.where(F.col("task").isin(*ALERT_TASKS)).select(
        "reply_id", "task", *KEY, "requested_at", strict_bool().alias("answer")
    )


def latest_model_outputs(texts: DataFrame) -> DataFrame:
    """Latest successful reply per county and task, with the number of attempts.

    One aggregation per (county, task): the maximum of
    (requested_at, reply_id, text) over successful replies is the latest,
    ties going to the larger id, and the row count is the attempts.
    """
    t = texts.where(F.col("county_fips").isNotNull() & F.col("county_name").isNotNull()
                    & F.col("state").isNotNull())
    ok = F.col("reply_status") == "OK"
    agg = t.groupBy(*KEY, "task").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.when(ok, F.struct("requested_at", "reply_id", "text"))).alias("_latest"),
    )
    return agg.where(F.col("_latest").isNotNull()).select(
        *KEY, "task", "_latest.reply_id", "_latest.requested_at", "_latest.text", "attempts"
    )


def upsert_latest_outputs(spark: SparkSession, root: str, batch: DataFrame,
                          batch_id: int | None = None) -> DataFrame:
    """Merge a batch of raw replies into the keyed latest-output table under ``root``.

    New replies (by ``reply_id``) are appended to a reply log; keys the batch
    touches are recomputed from the log and every other key keeps its row. Keys
    of earlier batches that were logged but never reached the table, because a
    run stopped in between, are recomputed as well.
    Replaying a batch, or the same replies again, leaves the table unchanged.
    """
    log = AppendLog(spark, f"{root}/replies")
    table = VersionedTable(spark, f"{root}/latest")
    if batch_id is None:
        done = log.batches()
        batch_id = (done[-1] + 1) if done else 0
    # A replayed batch is compared only with the batches before it, so it rewrites itself.
    current_log = log.read(batch.schema, before=batch_id)
    new = batch.dropDuplicates(["reply_id"])
    if current_log is not None:
        new = new.join(current_log.select("reply_id"), "reply_id", "left_anti")
    written = log.append(new, batch_id)
    all_replies = log.read(batch.schema, before=written + 1)
    merged = [v for v in table.versions() if v < written]
    touched = log.read(batch.schema, before=written + 1, after=merged[-1] if merged else None).select(
        *KEY, "task").distinct()
    fresh = latest_model_outputs(reply_texts(all_replies.join(touched, [*KEY, "task"], "left_semi")))
    previous = table.read(before=written)
    if previous is not None:
        kept = previous.join(touched, [*KEY, "task"], "left_anti")
        fresh = kept.unionByName(fresh)
    return table.write(fresh.select(*LATEST_COLUMNS), written)


def _latest_by_task(latest: DataFrame) -> DataFrame:
    """Latest texts pivoted to one row per county (one conditional aggregate, no self-joins)."""
    def pick(task):
        return F.max(F.when(F.col("task") == task, F.col("text")))

    return latest.groupBy(*KEY).agg(
        pick("narrative").alias("_narrative"),
        pick("classification").alias("_classification"),
        pick("abnormal_activity").alias("_abnormal"),
        pick("customer_alert").alias("_customer"),
        pick("monitoring").alias("_monitoring"),
    )


def prediction_synthesis(profile: DataFrame, latest: DataFrame,
                         as_of: datetime = DEFAULT_AS_OF,
                         include_monitoring: bool = False) -> DataFrame:
    """One prediction row per county from the profile and the latest model answers."""
    answers = _latest_by_task(latest)
    j = profile.select(*KEY, "total_historical_damage", "recent_5yr_damage",
                       "current_activity_level").join(answers, KEY, "left")
    f = classification_fields("_classification")
    cols = [
        *KEY, F.col("_narrative").alias("risk_narrative"),
        f["risk_score"].alias("risk_score"), f["risk_tier"].alias("risk_tier"),
        f["confidence_level"].alias("confidence_level"),
        f["primary_hazard"].alias("primary_hazard"), f["premium_factor"].alias("premium_factor"),
        F.coalesce(strict_bool("_abnormal"), F.lit(False)).alias("has_abnormal_activity"),
        F.coalesce(strict_bool("_customer"), F.lit(False)).alias("customer_alert_needed"),
        "total_historical_damage", "recent_5yr_damage", "current_activity_level",
        as_of_lit(as_of).alias("synthesis_timestamp"),
    ]
    if include_monitoring:
        cols.append(F.coalesce("_monitoring", F.lit(NO_THREAT_STATUS)).alias("monitoring_status"))
    return j.select(*cols)


def reply_failure_summary(replies: DataFrame) -> DataFrame:
    """Per task and model: calls, failures by kind, retried pairs and unusable answers.

    Works on the raw replies directly (text and status added in place), so the
    model column needs no join back by reply id.
    """
    t = with_reply_status(replies)
    f = classification_fields()
    ok = F.col("reply_status") == "OK"
    unusable = F.when(
        ok & (F.col("task") == "classification"),
        (~f["parsed"]) | f["risk_score"].isNull(),
    ).when(ok & F.col("task").isin(*ALERT_TASKS), strict_bool().isNull()).otherwise(F.lit(False))
    per_pair = t.groupBy("task", "model", *KEY).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("reply_status") == "FAILED").alias("failed"),
        F.count_if(F.col("reply_status") == "UNREADABLE").alias("unreadable"),
        F.count_if(F.col("reply_status") == "EMPTY").alias("empty"),
        F.count_if(ok).alias("ok"),
        F.count_if(unusable).alias("unusable"),
        F.min("requested_at").alias("first_call"),
        F.max("requested_at").alias("last_call"),
    )
    return per_pair.groupBy("task", "model").agg(
        F.sum("calls").cast("long").alias("calls"),
        F.sum("failed").cast("long").alias("failed"),
        F.sum("unreadable").cast("long").alias("unreadable"),
        F.sum("empty").cast("long").alias("empty"),
        F.sum("ok").cast("long").alias("ok"),
        F.count_if(F.col("calls") > 1).alias("retried_pairs"),
        F.sum("unusable").cast("long").alias("unusable_answers"),
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
    )
