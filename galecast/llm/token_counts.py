"""Token counts of a corpus for every context limit, from an exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.llm.storage import Scratch
from galecast.llm.tokens import byte_encoder, default_tokenizer, tokenizer_text, utf8_slices
from galecast.session import ship_library

# Lengths summed together before the suffix sums; keeps every window partition to so many rows.
LENGTH_SPAN = 1024


def encoded_length(tokenizer: str):
    """Column function: ids that the byte-level tokenizer file gives a text (null: 0)."""
    spec = tokenizer_text(tokenizer)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = byte_encoder(spec)
        for texts in batches:
            yield pa.array(np.array([len(encoder.encode(t or b"")) // 4
                                     for run in utf8_slices(texts) for t in run], dtype=np.int64))

    return F.arrow_udf(count, "long").asNondeterministic()


def length_histogram(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(n_tokens, documents): how many documents have each encoded length.

    A null or empty text counts as a document of length 0. Other columns are ignored.
    """
    ship_library(documents.sparkSession)
    lengths = documents.select(encoded_length(tokenizer)("text").alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row per length that occurs.

    For a limit of ``n_tokens``: ``documents`` of exactly that length,
    ``longer_documents`` that would be cut, ``kept_tokens`` left after cutting
    every document to the limit, ``total_tokens`` of the whole corpus and
    ``share_within``, the share of documents that fit uncut (the limit is that
    quantile of the lengths). Between two listed limits ``kept_tokens`` grows
    by ``longer_documents`` for each token, so the rows answer every limit.
    An empty histogram gives no rows.
    """
    h = histogram.select(
        "n_tokens", "documents", (F.col("n_tokens") * F.col("documents")).alias("_tokens"),
        F.floor(F.col("n_tokens") / LENGTH_SPAN).alias("_span"))
    # Suffix sums in two steps: over whole spans, then over the lengths within each span.
    spans = h.groupBy("_span").agg(F.sum("documents").alias("_d"), F.sum("_tokens").alias("_t"))
    above = Window.orderBy(F.col("_span").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spans = spans.select(
        "_span",
        F.coalesce(F.sum("_d").over(above), F.lit(0)).alias("_docs_above"),
        F.coalesce(F.sum("_t").over(above), F.lit(0)).alias("_tokens_above"),
        F.sum("_d").over(everything).alias("_all"), F.sum("_t").over(everything).alias("total_tokens"))
    within = (Window.partitionBy("_span").orderBy(F.col("n_tokens").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    longer = F.col("_docs_above") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    longer_tokens = F.col("_tokens_above") + F.coalesce(F.sum("_tokens").over(within), F.lit(0))
    return h.join(spans, "_span").select(
        "n_tokens", "documents", longer.alias("longer_documents"), longer_tokens.alias("_longer_tokens"),
        "total_tokens", "_all",
    ).select(
        "n_tokens", "documents", "longer_documents",
        (F.col("total_tokens") - F.col("_longer_tokens") + F.col("n_tokens") * F.col("longer_documents"))
        .alias("kept_tokens"),
        "total_tokens", (1 - F.col("longer_documents") / F.col("_all")).alias("share_within"))


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Totals at every context limit for the documents of a folder."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    # The totals read the histogram twice; stored, it costs one encoding of the texts.
    histogram = length_histogram(documents, default_tokenizer("byte_bpe_50k.json"))
    return limit_totals(Scratch(spark, "token-counts").store(histogram, "histogram"))
