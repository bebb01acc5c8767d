"""Precedents for current reports: past event descriptions that read alike, with the damage they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from galecast.config import RECENT_HOURS
from galecast.functions.blocks import bm25_top_k
from galecast.operators.history import event_impact
from galecast.operators.reports import recent_reports
from galecast.sources.tables import VersionedTable

# BM25's usual settings: how soon repeats of a word stop counting, and how much long texts are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def text_words(text) -> F.Column:
    """Unbroken runs of letters and digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1), F.lower)


def storm_precedents(aged_reports: DataFrame, events: DataFrame, folder: str, hours: int = RECENT_HOURS,
                     k: int = 10) -> DataFrame:
    """For every comment of a recent severe report, the ``k`` best matching narratives of past events by BM25.

    ``events`` has one row per event. Distinct narratives are kept under
    ``folder`` with their words, numbered in text order, which settles equal
    scores. Only words that occur in a comment are weighed; the comments are
    kept there too, with these weights, and meet narratives in blocks that
    return ``k`` rows per comment each.
    """
    spark = events.sparkSession
    told = event_impact(events.where(F.col("event_narrative").isNotNull())).groupBy("event_narrative").agg(
        F.count(F.lit(1)).alias("events"), F.avg("damage").alias("average_damage"))
    told = told.orderBy("event_narrative").select(
        F.monotonically_increasing_id().alias("id"), "*", text_words("event_narrative").alias("words"))
    # Number and mean length are taken while the narratives are written.
    seen = Observation()
    told = VersionedTable(spark, f"{folder}/narratives").write(
        told.observe(seen, F.count(F.lit(1)).alias("total"), F.avg(F.size("words")).alias("mean_length")))
    comments = recent_reports(aged_reports, hours).where(
        (F.col("severity_category") == "SEVERE") & F.col("comments").isNotNull()).select(
        F.col("comments").alias("query")).distinct().withColumn("terms", F.array_distinct(text_words("query")))
    asked = comments.select("query", F.explode("terms").alias("term"))

    total, mean_length = seen.get["total"], seen.get["mean_length"]
    # Counted before they meet the comments' words, so each task hands on a word once.
    holding = told.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("_n"))
    rarity = F.log1p((total - F.col("_n") + 0.5) / (F.col("_n") + 0.5))
    weighed = asked.join(holding.select("term", rarity.alias("rarity")), "term").groupBy("query").agg(
        F.collect_list(F.struct("term", "rarity")).alias("_terms")).select(
        "query", F.col("_terms.term").alias("terms"), F.col("_terms.rarity").alias("rarities"))
    # The search counts its queries before it deals them out. Stored, they don't need the narratives' words for each.
    weighed = VersionedTable(spark, f"{folder}/comments").write(weighed)

    best = Window.partitionBy("query").orderBy(F.desc("points"), "id")
    found = bm25_top_k(weighed, told.where(F.size("words") > 0), k, mean_length, SATURATION, LENGTH_WEIGHT)
    ranked = found.withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).join(told, "id").select(
        F.col("query").alias("comment"), "rank", F.col("event_narrative").alias("narrative"), "score", "events",
        "average_damage")
