"""Reports, risk zones and model answers held against the record.

These jobs tell how far the other tables can be trusted: whether preliminary
reports were confirmed, whether activity is unusual for the season, whether
risk zones foretold damage, and whether model answers follow the rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.config import DEFAULT_AS_OF, HISTORY_START_YEAR, KEY
from galecast.functions.columns import MICROS_PER_HOUR, civil_micros, fold
from galecast.operators.profile import risk_zone
from galecast.operators.replies import classification_fields
from galecast.operators.rules import PREMIUM_RANGE, risk_tier

SEASON_DAYS = 30


def spot_hazard(event_type="event_type"):
    """The report type (HAIL, TORNADO or WIND) that an official event type answers to, else NULL."""
    t = fold(event_type)
    return F.when(t.isin("HAIL", "TORNADO"), t).when(t.contains("WIND"), "WIND")


def report_event_links(reports: DataFrame, shards: DataFrame, hours: int = 24) -> DataFrame:
    """Each report with the official event nearest in time of its hazard and county, if one lies within ``hours``.

    Names match after case and white-space folding; equal gaps go to the
    smaller event id. Reports without a match, or without county, state or
    time, keep NULL in ``event_id`` and ``gap_minutes``.

    Distinct event and report times are merged on one time line per county,
    hazard and stretch of ``hours``, so neither repeated rows nor a busy
    county's events times reports are ever formed.
    """
    span = hours * MICROS_PER_HOUR
    place = ["_name", "_state", "_hazard"]
    events = shards.select(
        fold("cz_name").alias("_name"), fold("state").alias("_state"), spot_hazard().alias("_hazard"),
        civil_micros("event_begin_time").alias("_at"), "event_id",
    ).where(F.col("_hazard").isNotNull()).groupBy(*place, "_at").agg(F.min("event_id").alias("_event"))
    keyed = reports.select(
        "report_type", "timestamp", "location", "county", "state", fold("county").alias("_name"),
        fold("state").alias("_state"), F.col("report_type").alias("_hazard"),
        F.unix_micros("timestamp").alias("_at"))
    asked = keyed.select(*place, "_at").dropna().distinct()
    # An event is also placed on the neighbouring stretches, where reports within reach of it may lie.
    stretch = F.floor(F.col("_at") / F.lit(span))
    line = events.withColumn("_stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1))).unionByName(
        asked.withColumns({"_event": F.lit(None).cast("long"), "_stretch": stretch}))
    w = Window.partitionBy(*place, "_stretch").orderBy("_at")
    event = F.when(F.col("_event").isNotNull(), F.struct("_at", "_event"))
    line = line.select(
        *place, "_at", "_event",
        F.last(event, ignorenulls=True).over(w.rangeBetween(Window.unboundedPreceding, 0)).alias("_before"),
        F.first(event, ignorenulls=True).over(w.rangeBetween(0, Window.unboundedFollowing)).alias("_after"))

    def candidate(side):
        gap = F.abs(F.col(f"{side}._at") - F.col("_at"))
        return F.when(gap <= span, F.struct(gap.alias("gap"), F.col(f"{side}._event").alias("event_id")))

    nearest = line.where(F.col("_event").isNull()).select(
        *place, "_at", F.least(candidate("_before"), candidate("_after")).alias("_link"))
    return keyed.join(nearest, [*place, "_at"], "left").select(
        "report_type", "timestamp", "location", "county", "state", F.col("_link.event_id").alias("event_id"),
        F.floor(F.col("_link.gap") / F.lit(60_000_000)).cast("long").alias("gap_minutes"))


def seasonal_activity_anomalies(profile: DataFrame, shards: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active counties' last 30 days of reports beside the official events of the same days in every earlier year."""
    years = as_of.year - HISTORY_START_YEAR

    def season_end(year):
        # A clock on 29 February uses the 28th in every year.
        day = 28 if (as_of.month, as_of.day) == (2, 29) else as_of.day
        return F.make_date(year, F.lit(as_of.month), F.lit(day))

    date = F.to_date("event_begin_time")
    own = F.year(date)
    season = F.when(date < season_end(own), own).otherwise(own + 1)
    counts = shards.where(spot_hazard().isNotNull()).select(
        F.col("cz_fips_code").alias("county_fips"), F.col("cz_name").alias("county_name"), "state",
        date.alias("_date"), season.alias("_season"),
    ).where((F.col("_date") >= F.date_sub(season_end(F.col("_season")), SEASON_DAYS))
            & F.col("_season").between(HISTORY_START_YEAR, as_of.year - 1))
    counts = counts.groupBy(*KEY, "_season").agg(F.count(F.lit(1)).alias("_n"))
    # One number per year and county: at most as many as there are years.
    counts = counts.groupBy(*KEY).agg(F.collect_list("_n").alias("_counts"), F.sum("_n").alias("_sum"))
    active = profile.where(F.col("current_activity_level") > 0).select(*KEY, "current_activity_level")
    mean = F.coalesce("_sum", F.lit(0)) / F.lit(float(years))
    level = F.col("current_activity_level")
    return active.join(counts, KEY, "left").select(
        *KEY, "current_activity_level", mean.alias("seasonal_mean"),
        F.coalesce(F.array_max("_counts"), F.lit(0)).cast("long").alias("seasonal_max"),
        F.coalesce(F.size(F.filter("_counts", lambda n: n >= level)), F.lit(0)).cast("int").alias("years_reached"),
        F.when(mean > 0, level / mean).alias("activity_ratio"))


def risk_zone_backtest(history: DataFrame, first_cutoff: int = 1960, last_cutoff: int = 2020,
                       horizon: int = 5) -> DataFrame:
    """How much of the damage of the next ``horizon`` years fell into each preliminary risk zone, per cut-off year.

    A county's zone at a cut-off comes only from its history before that
    year. The history is first reduced to one entry per county and year, so
    the work for all cut-offs grows with counties, not with events.
    """
    yearly = history.groupBy(*KEY, "event_year").agg(
        F.sum("total_damage").alias("damage"), F.sum("event_count").alias("events"),
        F.max("max_single_event_damage").alias("worst"))
    county = yearly.groupBy(*KEY).agg(
        F.collect_list(F.struct(F.col("event_year").alias("year"), "damage", "events", "worst")).alias("_years"),
        F.min("event_year").alias("_first"))
    at = county.withColumn("cutoff_year", F.explode(F.sequence(F.lit(first_cutoff), F.lit(last_cutoff))))
    c = F.col("cutoff_year")
    at = at.where(F.col("_first") < c).withColumns({
        "_past": F.filter("_years", lambda y: y["year"] < c),
        "_recent": F.filter("_years", lambda y: (y["year"] < c) & (y["year"] >= c - 5)),
        "_later": F.filter("_years", lambda y: (y["year"] >= c) & (y["year"] < c + horizon)),
    })

    def total(years, part):
        return F.aggregate(years, F.lit(0).cast("long"), lambda acc, y: acc + y[part])

    def largest(years):
        return F.coalesce(F.array_max(F.transform(years, lambda y: y["worst"])), F.lit(0)).cast("long")

    at = at.select(
        "cutoff_year", total("_past", "damage").alias("total_historical_damage"),
        total("_past", "events").alias("total_historical_events"), largest("_past").alias("worst_case_event"),
        total("_recent", "damage").alias("recent_5yr_damage"), total("_recent", "events").alias("recent_5yr_events"),
        F.lit(0).alias("current_severe_threats"), total("_later", "damage").alias("_damage"),
        largest("_later").alias("_worst"))
    zones = at.withColumn("zone", risk_zone()).groupBy("cutoff_year", "zone").agg(
        F.count(F.lit(1)).alias("counties"), F.count_if(F.col("_damage") > 0).alias("hit_counties"),
        F.sum("_damage").alias("later_damage"), F.max("_worst").alias("worst_later_event"))
    everywhere = F.sum("later_damage").over(Window.partitionBy("cutoff_year"))
    return zones.select(
        "cutoff_year", "zone", "counties", "hit_counties", "later_damage",
        F.when(everywhere != 0, F.col("later_damage") / everywhere.cast("double")).alias("damage_share"),
        "worst_later_event")


HAZARDS = ["HAIL", "HURRICANE", "SEVERE_STORM", "FLOOD", "MIXED_PERILS"]


def model_answer_audit(latest: DataFrame, rule_classes: DataFrame) -> DataFrame:
    """Each county's latest model classification: well-formed, consistent in itself, and in line with the rules?

    ``valid`` is never NULL; every other comparison is NULL when a side of it is.
    """
    fields = classification_fields()
    answers = latest.where(F.col("task") == "classification").select(
        *KEY, "reply_id", *[fields[c].alias(c) for c in (
            "risk_score", "risk_tier", "confidence_level", "primary_hazard", "premium_factor")])
    by_rule = rule_classes.select(
        *KEY, F.col("risk_score").alias("rule_score"), F.col("risk_tier").alias("_tier"),
        F.col("primary_hazard").alias("_hazard"))
    tier, premium, score = F.col("risk_tier"), F.col("premium_factor"), F.col("risk_score")
    valid = (score.between(0, 100) & tier.isin(*PREMIUM_RANGE) & F.col("confidence_level").between(0, 1)
             & F.col("primary_hazard").isin(*HAZARDS) & premium.between(0.5, 5.0))
    in_range = F.lit(False)
    for name, (low, high) in PREMIUM_RANGE.items():
        in_range = F.when(tier == name, premium.between(low, high)).otherwise(in_range)
    return answers.join(by_rule, KEY, "left").select(
        *KEY, "reply_id", "risk_score", "risk_tier", F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(score.isNotNull(), tier == risk_tier()).alias("tier_fits_score"),
        F.when(tier.isNotNull() & premium.isNotNull(), in_range).alias("premium_fits_tier"),
        "rule_score", (score - F.col("rule_score")).alias("score_gap"),
        (tier == F.col("_tier")).alias("same_tier"), (F.col("primary_hazard") == F.col("_hazard")).alias("same_hazard"))
