"""Mixing document sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
# Sources up to this count are sent to every task; beyond it they are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target size per source: (source, source_size) becomes (source, source_size, target).

    The targets add up to ``share`` times all sizes, in proportion to
    ``weights`` (dealt to the sources in code point order, null last, and
    repeated), but none is above ``most`` times its source's size: what a
    source can't take is shared by weight among the others. That is one common
    level per unit of weight, cut off at each source's limit. With sources in
    the order in which they reach their limits, it is the largest of the levels
    left when the first 0, 1, 2, ... of them are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    s = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    s = s.withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    order = [F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last()]
    full = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    still_open = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * F.lit(float(share))
            - F.coalesce(F.sum("_limit").over(full), F.lit(0.0)))
    s = s.withColumn("_level", left / F.sum("_weight").over(still_open))
    return s.select("source", "source_size", F.least(
        F.col("_limit"), F.col("_weight") * F.max("_level").over(everything)).alias("target"))


def plan_mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
             seed: int = 0) -> DataFrame:
    """``documents`` with the number of copies that brings each source near its target.

    Needs ``doc_id``, ``text`` and ``source``. Adds ``mix_size`` (words of the
    text, 0 for null), ``mix_source_size``, ``mix_target`` and ``mix_copies``,
    replacing columns of these names. A source's rate is its target over its
    size; each document is taken floor(rate) times, and once more when a number
    hashed from ``seed``, id and text falls below the fraction, so reruns and
    retried tasks agree. Rows that repeat both id and text share a decision.
    A source without words has rate 0.
    """
    sized = documents.withColumn("mix_size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    sizes = sized.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).select(
        F.col("source").alias("_source"), F.col("source_size").alias("mix_source_size"),
        F.col("target").alias("mix_target")).persist()
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    joined = sized.drop("mix_source_size", "mix_target", "mix_copies").join(
        targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return joined.withColumn("mix_copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")))


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as ``plan_mix`` decides, with its own columns only."""
    plan = plan_mix(documents, **settings)
    copies = plan.where("mix_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
    return copies.select(*[F.col(f"`{c}`") for c in documents.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For each document of a folder, its size, its source's target and the words the mix takes from it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return plan_mix(documents).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))
