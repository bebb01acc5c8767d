"""Distributed batch inference with a caller-supplied model backend.

A backend is a picklable object with ``generate(prompts, options)`` returning
one provider-style JSON response (or None) per prompt, and
``embed(texts, dim, task_type)`` returning one vector (or None) per text. It
is created on the executors, called with bounded batches from
``mapInPandas``, and every input row gives exactly one output row: a failed
call yields NULL plus a status instead of dropping or repeating rows. Filters
must run before these operators, because Spark cannot push a filter through
``mapInPandas``; write the result before reusing it, since a retried task
calls the model again.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from dataclasses import dataclass, field
from datetime import datetime

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from galecast.config import DEFAULT_AS_OF, EMBEDDING_DIM, KEY
from galecast.functions.columns import as_of_lit
from galecast.operators.replies import CLASSIFICATION, accept_repeated_keys, response_text, strict_bool, typed_answer
from galecast.operators.rules import (
    alert_context,
    has_increasing_risk,
    is_abnormal_activity,
    should_alert_customers,
    with_classification,
)
from galecast.operators.vectors import embedding_status


@dataclass(frozen=True)
class GenerationOptions:
    """Sampling settings passed to the text backend."""

    temperature: float = 0.2
    max_output_tokens: int = 1500
    top_p: float = 0.8
    top_k: int | None = 40
    extra: dict = field(default_factory=dict)


def wrap_response(text: str | None) -> str | None:
    """A text answer in the provider's response layout."""
    if text is None:
        return None
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]})


class HashingEmbeddingBackend:
    """Offline embeddings by signed token hashing (same rule as ``hashed_text_embeddings``)."""

    _split = re.compile(r"[^\w]+|_", re.UNICODE)

    def embed(self, texts, dim=EMBEDDING_DIM, task_type=None):
        out = []
        for t in texts:
            if t is None:
                out.append(None)
                continue
            v = np.zeros(dim)
            for tok in self._split.split(t.lower()):
                if not tok:
                    continue
                h = hashlib.md5(tok.encode("utf-8")).hexdigest()
                v[int(h[:8], 16) % dim] += 1.0 if int(h[8], 16) % 2 == 0 else -1.0
            n = np.linalg.norm(v)
            out.append((v / n if n > 0 else v).tolist())
        return out


class ExtractiveTextBackend:
    """Offline stand-in text model: answers with the data paragraph of the prompt.

    It lets the generation stages run end to end without a model service;
    swap in a real backend for generated prose.
    """

    def generate(self, prompts, options=None):
        out = []
        for p in prompts:
            if p is None:
                out.append(None)
                continue
            body = p.strip().split("\n\n")[-1]
            out.append(wrap_response(body))
        return out


class TextFactsBackend:
    """Offline stand-in for typed questions: answers with a JSON object of facts about the prompt's text."""

    def generate(self, prompts, options=None):
        out = []
        for p in prompts:
            body = p.partition("\n\n")[2]
            facts = {"first_sentence": re.split(r"(?<=[.!?])\s", body.strip(), maxsplit=1)[0],
                     "words": len(body.split()), "has_numbers": any(c.isdigit() for c in body)}
            out.append(wrap_response(json.dumps(facts)))
        return out


def _with_last_paragraph(prompt: str, text):
    return F.concat(F.col(prompt), F.lit("\n\n"), text)


def with_rule_classification(class_prompts: DataFrame) -> DataFrame:
    """Classification prompts that end with the rules' own answer as JSON.

    A model can take it as a reference; ``ExtractiveTextBackend`` repeats it.
    """
    fields = ["risk_score", "risk_tier", "confidence_level", "primary_hazard", "premium_factor"]
    answered = with_classification(class_prompts)
    return answered.withColumn("prompt", _with_last_paragraph("prompt", F.to_json(F.struct(*fields)))).drop(*fields)


def with_rule_alerts(conditions: DataFrame) -> DataFrame:
    """Alert prompts that end with the rules' own answer, TRUE or FALSE."""
    answers = {"abnormal_activity_prompt": is_abnormal_activity(), "customer_alert_prompt": should_alert_customers(),
               "increasing_risk_prompt": has_increasing_risk()}
    return conditions.withColumns({
        prompt: _with_last_paragraph(prompt, F.upper(answer.cast("string"))) for prompt, answer in answers.items()})


# Rows whose answers a task holds at once.
HELD_ROWS = 256
# Size of the parts in which Spark hands texts to Python.
HELD_BYTES = "4m"


def _hand_over_in_small_parts(spark: SparkSession) -> None:
    """Bound what a Python process holds by size: Spark's own limits let through 10,000 texts or 64 MB at a time.

    Spark reads this setting of the session when the rows are computed.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", HELD_BYTES)


def _call_in_batches(fn, values, batch_size, retries):
    results = [None] * len(values)
    errors = [None] * len(values)
    for start in range(0, len(values), batch_size):
        chunk = values[start:start + batch_size]
        todo = [i for i, v in enumerate(chunk) if v is not None]
        if not todo:
            continue
        last_error = None
        for _ in range(retries + 1):
            try:
                answers = fn([chunk[i] for i in todo])
                if len(answers) != len(todo):
                    raise ValueError(f"backend returned {len(answers)} answers for {len(todo)} inputs")
                for i, a in zip(todo, answers):
                    results[start + i] = a
                last_error = None
                break
            except Exception as e:  # a failed batch turns into a per-row status
                last_error = f"{type(e).__name__}: {e}"
        if last_error is not None:
            for i in todo:
                errors[start + i] = last_error
    return results, errors


def _map_backend(df: DataFrame, input_col: str, out_fields, call, batch_size: int, retries: int):
    schema = StructType(df.schema.fields + out_fields)
    names = df.columns
    out_names = [f.name for f in out_fields]
    # Whole batches, so that the model is called as if all rows were held.
    step = batch_size * max(1, HELD_ROWS // batch_size)

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), step):
                out = pdf[names].iloc[start:start + step].copy()
                results, errors = _call_in_batches(call, out[input_col].tolist(), batch_size, retries)
                out[out_names[0]] = results
                out[out_names[1]] = errors
                yield out

    return df.mapInPandas(run, schema)


def generate_text(df: DataFrame, prompt_col: str, backend, options: GenerationOptions | None = None,
                  batch_size: int = 16, retries: int = 2, output_col: str = "generated_text") -> DataFrame:
    """Add the model's text answer for each prompt, plus the raw response and an error status."""
    accept_repeated_keys(df.sparkSession)
    _hand_over_in_small_parts(df.sparkSession)
    opts = options or GenerationOptions()
    raw = _map_backend(
        df, prompt_col,
        [StructField("_response", StringType()), StructField("_error", StringType())],
        lambda ps: backend.generate(ps, opts), batch_size, retries)
    return raw.withColumn(output_col, response_text("_response")).withColumn(
        "generation_status",
        F.when(F.col(prompt_col).isNull(), "SKIPPED").when(F.col("_error").isNotNull(), F.col("_error"))
        .when(F.col(output_col).isNull(), "EMPTY").otherwise("OK"),
    ).withColumnRenamed("_response", "raw_response").drop("_error")


def generate_table(df: DataFrame, prompt_col: str, backend, schema: StructType = CLASSIFICATION,
                   options: GenerationOptions | None = None, batch_size: int = 16, retries: int = 2) -> DataFrame:
    """Add the fields of ``schema`` read from the model's JSON answer, in place of columns of these names.

    A field is NULL where the answer lacks it or holds another kind of value,
    and every field is where the answer is not one JSON object.
    """
    g = generate_text(df, prompt_col, backend, options, batch_size, retries, "_answer")
    g = g.withColumn("_answer", typed_answer("_answer", schema))
    return g.withColumns({f: F.col("_answer")[f] for f in schema.names}).drop("_answer")


def generate_bool(df: DataFrame, prompt_col: str, backend, output_col: str,
                  options: GenerationOptions | None = None, batch_size: int = 16,
                  retries: int = 2) -> DataFrame:
    """Add a strict TRUE/FALSE answer per prompt; any other answer is NULL."""
    g = generate_text(df, prompt_col, backend, options, batch_size, retries, "_answer")
    return g.withColumn(output_col, strict_bool("_answer")).drop("_answer", "raw_response").withColumnRenamed(
        "generation_status", f"{output_col}_status")


def generate_embedding(df: DataFrame, content_col: str, backend, dim: int = EMBEDDING_DIM,
                       task_type: str = "SEMANTIC_SIMILARITY", batch_size: int = 64,
                       retries: int = 2, output_col: str = "embedding") -> DataFrame:
    """Add a ``dim``-wide vector per text and its status (FAILED, INVALID_DIMENSION, SUCCESS)."""
    _hand_over_in_small_parts(df.sparkSession)
    raw = _map_backend(
        df, content_col,
        [StructField(output_col, ArrayType(DoubleType())), StructField("_error", StringType())],
        lambda ts: backend.embed(ts, dim, task_type), batch_size, retries)
    return raw.withColumn("embedding_status", embedding_status(output_col, dim)).drop("_error")


def risk_narratives_generated(prompts: DataFrame, backend, options: GenerationOptions | None = None,
                              as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Generated risk assessments for counties with a full key and an underwriting prompt."""
    rows = prompts.where(F.col("county_fips").isNotNull() & F.col("county_name").isNotNull()
                         & F.col("state").isNotNull())
    rows = rows.select(*KEY, "risk_context", "risk_summary", "underwriting_prompt")
    g = generate_text(rows, "underwriting_prompt", backend, options, output_col="risk_assessment_text")
    return g.select("risk_assessment_text", *KEY, "risk_context", "risk_summary",
                    "underwriting_prompt", "generation_status",
                    as_of_lit(as_of).alias("generation_timestamp"))


def monitoring_alerts_generated(prompts: DataFrame, backend,
                                options: GenerationOptions | None = None,
                                as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Generated monitoring assessments for active counties."""
    opts = options or GenerationOptions(top_k=None)
    rows = prompts.where(F.col("county_fips").isNotNull() & F.col("county_name").isNotNull()
                         & F.col("state").isNotNull() & (F.col("current_activity_level") > 0))
    rows = rows.select(*KEY, "current_activity_level", "current_severe_threats", "monitoring_prompt")
    g = generate_text(rows, "monitoring_prompt", backend, opts, output_col="monitoring_alert_text")
    return g.select("monitoring_alert_text", *KEY, "current_activity_level", "current_severe_threats",
                    "monitoring_prompt", "generation_status", as_of_lit(as_of).alias("alert_timestamp"))


def ai_risk_classifications(class_prompts: DataFrame, backend,
                            options: GenerationOptions | None = None,
                            as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Typed risk classifications answered by a model for every county with a full key."""
    rows = class_prompts.where(F.col("county_fips").isNotNull() & F.col("county_name").isNotNull()
                               & F.col("state").isNotNull())
    rows = rows.select(*KEY, "total_historical_damage", "prompt")
    g = generate_table(rows, "prompt", backend, options=options)
    return g.select(*KEY, "total_historical_damage", "risk_score", "risk_tier", "confidence_level",
                    "primary_hazard", "premium_factor", "generation_status",
                    as_of_lit(as_of).alias("classification_timestamp"))


def alert_triggers(conditions: DataFrame, backend, options: GenerationOptions | None = None,
                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Three yes/no model answers per active county, with priority, context and prompts used."""
    rows = conditions.select(*KEY, "current_activity_level", "current_severe_threats",
                             "annual_event_frequency", "abnormal_activity_prompt",
                             "customer_alert_prompt", "increasing_risk_prompt", "suggested_priority")
    rows = generate_bool(rows, "abnormal_activity_prompt", backend, "is_abnormal_activity", options)
    rows = generate_bool(rows, "customer_alert_prompt", backend, "should_alert_customers", options)
    rows = generate_bool(rows, "increasing_risk_prompt", backend, "has_increasing_risk", options)
    return rows.select(
        *KEY, "current_activity_level", "current_severe_threats", "is_abnormal_activity",
        "should_alert_customers", "has_increasing_risk",
        F.col("suggested_priority").alias("alert_priority"), alert_context().alias("alert_context"),
        F.col("abnormal_activity_prompt").alias("abnormal_prompt_used"),
        F.col("customer_alert_prompt").alias("customer_prompt_used"),
        F.col("increasing_risk_prompt").alias("risk_trend_prompt_used"),
        "is_abnormal_activity_status", "should_alert_customers_status", "has_increasing_risk_status",
        as_of_lit(as_of).alias("evaluation_timestamp"))


def risk_embeddings(prep: DataFrame, backend, dim: int = EMBEDDING_DIM,
                    as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A similarity vector of every county's risk summary, stored with profile fields."""
    rows = prep.select(*KEY, "risk_summary", "preliminary_risk_classification", "total_historical_damage")
    g = generate_embedding(rows, "risk_summary", backend, dim, output_col="risk_embedding_vector")
    return g.select("risk_embedding_vector", *KEY, "risk_summary", "preliminary_risk_classification",
                    "total_historical_damage", "embedding_status",
                    as_of_lit(as_of).alias("embedding_timestamp"))


def context_embeddings(prep: DataFrame, backend, dim: int = EMBEDDING_DIM,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """A vector of every non-empty context paragraph, marked SUCCESS, FAILED or INVALID_DIMENSION."""
    rows = prep.where(F.length("risk_context") > 0).select(*KEY, "risk_context")
    g = generate_embedding(rows, "risk_context", backend, dim, output_col="context_embedding_vector")
    return g.select("context_embedding_vector", "embedding_status", *KEY, "risk_context",
                    as_of_lit(as_of).alias("embedding_timestamp"))


def _document_prompts(documents: DataFrame, template: str) -> DataFrame:
    """(doc_id, prompt) with each whole text in the ``{text}`` slot of ``template``."""
    before, _, after = template.partition("{text}")
    return documents.select("doc_id", F.concat(F.lit(before), F.col("text"), F.lit(after)).alias("prompt"))


def batch_document_generation(documents: DataFrame, backend, prompt_template: str,
                              options: GenerationOptions | None = None) -> DataFrame:
    """One model answer per document; ``prompt_template`` has a ``{text}`` slot for the whole text."""
    rows = _document_prompts(documents, prompt_template)
    return generate_text(rows, "prompt", backend, options, output_col="answer").select(
        "doc_id", "answer", "generation_status")


def batch_typed_generation(documents: DataFrame, backend, prompt_template: str, schema: StructType,
                           options: GenerationOptions | None = None) -> DataFrame:
    """One row per document with the model's answer as typed columns of ``schema``."""
    rows = _document_prompts(documents, prompt_template)
    return generate_table(rows, "prompt", backend, schema, options).select(
        "doc_id", *[F.col(f"`{name}`") for name in schema.names], "generation_status")


def batch_document_embedding(documents: DataFrame, backend, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One fixed-width vector per document text."""
    rows = documents.select("doc_id", "text")
    return generate_embedding(rows, "text", backend, dim).select("doc_id", "embedding", "embedding_status")


# Ship this module's task functions by value, so executors run them without
# having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
