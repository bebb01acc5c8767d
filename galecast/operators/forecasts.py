"""Forecasts learned from the storm record, checked against years that the model hasn't seen."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.config import KEY
from galecast.session import scratch_path
from galecast.sources.tables import VersionedTable

PAST_FACTS = ["events", "events_5", "events_15", "damage", "heavy_years"]


def heavy_loss_forecast(history: DataFrame, cutoff: int = 2020, heavy: int = 10_000_000, horizon: int = 5,
                        lessons: int = 11) -> DataFrame:
    """The chance that a county loses more than ``heavy`` dollars in the ``horizon`` years from ``cutoff``, and its loss.

    A logistic regression learns from the ``lessons`` latest years that already
    had their whole horizon before ``cutoff``: how often events and damage up to
    such a year were followed by heavy losses. Years from ``cutoff`` on only
    fill ``later_damage``. If no past county had, or every one had, heavy losses,
    or there is no past to learn from, that share (0 without a past) is forecast.
    """
    # Dealt by county once, for both groupings.
    yearly = history.select(*KEY, "event_year", "total_damage", "event_count").repartition(*KEY).groupBy(
        *KEY, "event_year").agg(
        F.sum("total_damage").alias("_damage"), F.sum("event_count").alias("_events"))
    year, start = F.col("event_year"), F.col("_start")
    starts = [*range(cutoff - horizon - lessons + 1, cutoff - horizon + 1), cutoff]

    def total(amount, when):
        return F.coalesce(F.sum(F.when(when, F.col(amount) if isinstance(amount, str) else amount)), F.lit(0))

    past = year < start
    seen = yearly.withColumn("_start", F.explode(F.array(*map(F.lit, starts)))).groupBy(*KEY, "_start").agg(
        F.log1p(total("_events", past)).alias("events"),
        *[F.log1p(total("_events", past & (year >= start - n))).alias(f"events_{n}") for n in (5, 15)],
        F.log1p(total("_damage", past)).alias("damage"),
        F.log1p(total(F.lit(1), past & (F.col("_damage") > heavy))).alias("heavy_years"),
        total("_damage", (year >= start) & (year < start + horizon)).cast("long").alias("later_damage"),
    ).where(F.col("events") > 0)
    # Learning reads these few rows a county many times.
    spark = history.sparkSession
    seen = VersionedTable(spark, scratch_path(spark, "loss-forecast")).write(seen)
    seen = VectorAssembler(inputCols=PAST_FACTS, outputCol="_facts").transform(seen)
    known = seen.where(start < cutoff).withColumn("_heavy", (F.col("later_damage") > heavy).cast("double"))
    asked = seen.where(start == cutoff)
    share = known.agg(F.avg("_heavy")).first()[0] or 0.0
    if 0 < share < 1:
        model = LogisticRegression(featuresCol="_facts", labelCol="_heavy", regParam=0.001, probabilityCol="_chances").fit(known)
        # Rounded, so that the order in which rows were added up doesn't show.
        asked = model.transform(asked).withColumn("probability", F.round(vector_to_array("_chances")[1], 6))
    else:
        asked = asked.withColumn("probability", F.lit(share))
    return asked.select(*KEY, "probability", "later_damage")
