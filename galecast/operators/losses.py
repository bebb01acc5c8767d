"""Losses as insurers count them: expected yearly loss per county, and loss per storm occurrence."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.config import HISTORY_START_YEAR, KEY
from galecast.operators.history import event_impact


def county_loss_costs(history: DataFrame, first_year: int = HISTORY_START_YEAR, last_year: int = 2024) -> DataFrame:
    """Expected yearly loss per county: its own mean loss, drawn towards its state's mean.

    The weight of the own record (``credibility``) is the share of the
    differences between a state's counties that chance from year to year does
    not explain. Years without events count as years without loss.
    """
    years = float(last_year - first_year + 1)
    yearly = history.where(F.col("event_year").between(first_year, last_year)).groupBy(*KEY, "event_year").agg(
        F.sum("total_damage").cast("double").alias("loss"))
    n, mean = F.count(F.lit(1)), F.avg("loss")
    # Squared deviations of the years with events, then what the quiet years add to them.
    spread = F.var_pop("loss") * n + mean * mean * n * (F.lit(years) - n) / F.lit(years)
    counties = yearly.groupBy(*KEY).agg((F.sum("loss") / F.lit(years)).alias("own_loss"),
                                        (spread / F.lit(years - 1)).alias("_v"))
    # A window over a state's counties, whose number is bounded.
    state = Window.partitionBy("state")
    chance = F.avg("_v").over(state) / F.lit(years)
    rows = counties.withColumns({
        "state_loss": F.avg("own_loss").over(state), "_chance": chance,
        "_between": F.when(F.count(F.lit(1)).over(state) > 1, F.var_samp("own_loss").over(state)) - chance})
    rows = rows.withColumn("credibility", F.when(
        F.col("_between") > 0, F.round(F.col("_between") / (F.col("_between") + F.col("_chance")), 6)).otherwise(0.0))
    z = F.col("credibility")
    return rows.select(*KEY, "own_loss", "state_loss", "credibility",
                       (z * F.col("own_loss") + (1 - z) * F.col("state_loss")).alias("expected_loss"))


def storm_loss_occurrences(events: DataFrame, hours: int = 72) -> DataFrame:
    """Damage per occurrence: all that begins in a state within ``hours`` of the occurrence's first event.

    ``events`` has one row per event. Only a state's distinct begin times,
    whose number is bounded by the calendar, are put in order in one task;
    the events are then added up by occurrence wherever they are.
    """
    damaging = event_impact(events).where((F.col("damage") > 0) & F.col("event_begin_time").isNotNull())
    span = np.timedelta64(hours, "h")

    def occurrences(times: pd.DataFrame) -> pd.DataFrame:
        times = times.sort_values("event_begin_time")
        begin = times["event_begin_time"].to_numpy()
        starts, at = [], 0
        while at < len(begin):
            starts.append(at)
            at = int(np.searchsorted(begin, begin[at] + span))
        sizes = np.diff([*starts, len(begin)])
        return times.assign(occurrence_start=np.repeat(begin[starts], sizes))

    opened = damaging.select("state", "event_begin_time").distinct().groupBy("state").applyInPandas(
        occurrences, "state string, event_begin_time timestamp_ntz, occurrence_start timestamp_ntz")
    rows = damaging.join(opened, ["state", "event_begin_time"]).groupBy("state", "occurrence_start").agg(
        F.max("event_begin_time").alias("last_begin"), F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set(F.struct("cz_fips_code", "cz_name"))).cast("long").alias("counties"),
        F.sum("damage").alias("damage"), F.max("damage").alias("largest_event"))
    in_year = Window.partitionBy("state", F.year("occurrence_start")).orderBy(F.desc("damage"), "occurrence_start")
    return rows.withColumn("year_rank", F.row_number().over(in_year))


# Ship this module's task functions by value, so executors run them without
# having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
