"""The corpus pipeline: documents in, encoded training text out, one written table per stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galecast.llm import chunked_encoding, credentials, language_id, mixing, shingle_join
from galecast.llm.storage import Scratch
from galecast.llm.tokens import default_tokenizer

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified; those that the model rejects go.

    A null text, or one without a letter, is rejected. Without labelled texts
    there is no model to judge by, and all documents stay.
    """
    model = language_id.fit_model(docs)
    return docs if model is None else language_id.identify(docs, model).where("lang_accepted").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates on five-word shingles.

    Documents without words, or with a null text, are in no group and stay.
    Texts are told apart by id and text together, so a text stays if only its
    id is repeated; of rows that repeat both, one stays.
    """
    numbered = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    rows = numbered.groupBy("_row").agg(F.min("doc_id").alias("_id"), F.count(F.lit(1)).alias("_times"))
    groups = shingle_join.similar_documents(numbered.select(F.col("_row").alias("doc_id"), "text"), n=5, percent=80)
    placed = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct().join(rows, "_row")
    # Null ids come last.
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.isnull("_id"), "_id", "_row"))["_row"].alias("_first"))
    marked = placed.join(first, "component_id")
    others = marked.where("_row <> _first").select("_row")
    repeated = marked.where("_row = _first AND _times > 1").select("_row")
    kept = numbered.join(others, "_row", "left_anti")
    once = kept.join(repeated, "_row", "left_anti")
    again = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return once.select(*docs.columns).union(again.select(*docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials masked in their text; a null text stays null."""
    scanned = credentials.scan(docs, credentials.learn_formats(docs))
    return scanned.withColumns({"text": F.col("masked_text"), "n_chars": F.length("masked_text").cast("long")}).select(
        *docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights.

    A null text has no words, so it counts nothing towards a source's size and is taken at its source's rate.
    """
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, checked to decode to its text; a null text has no ids."""
    out = chunked_encoding.encode_and_decode(docs, default_tokenizer("byte_bpe_50k.json"))
    return out.select("doc_id", "source", "lang", "ids", F.size("ids").cast("long").alias("n_tokens"),
                      (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES: list[tuple[str, Stage]] = [
    ("known languages", known_languages),
    ("one of each near duplicate", one_of_each),
    ("without secrets", without_secrets),
    ("mixed sources", mixed_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage reads the table its predecessor wrote."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, sf_dir), f"stage-{i}")
    return docs
