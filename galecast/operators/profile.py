"""The one-row-per-county risk profile and the views built on it.

The profile joins the lifetime history summary with the last 30 days of
reports. Both sides are already aggregated to one row per county (or per
report county name), so the join works on county-sized inputs, not on
event volume; AQE picks broadcast or shuffle from their measured size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.config import DEFAULT_AS_OF, HISTORY_START_YEAR, KEY, RECENT_HOURS
from galecast.functions.columns import as_of_lit, fold
from galecast.operators.reports import recent_activity

PROFILE_COLUMNS = [
    *KEY, "total_historical_events", "total_historical_damage", "avg_monthly_damage",
    "damage_volatility", "worst_case_event", "event_type_diversity", "recent_5yr_damage",
    "recent_5yr_events", "current_activity_level", "current_severe_threats",
    "hours_since_activity", "volatility_category", "risk_trend", "damage_per_event",
    "annual_event_frequency", "top_damage_event_types", "seasonal_patterns",
    "last_updated_timestamp", "preliminary_risk_classification",
]

# Activity of a county with no recent reports.
NO_ACTIVITY_HOURS = 999_999


def volatility_category() -> F.Column:
    ratio = F.try_divide(F.col("damage_volatility"), F.col("avg_monthly_damage"))
    return (F.when(ratio > 100, "HIGH_VOLATILITY").when(ratio > 10, "MODERATE_VOLATILITY")
            .otherwise("LOW_VOLATILITY"))


def risk_trend(as_of: datetime) -> F.Column:
    years = as_of.year - HISTORY_START_YEAR
    baseline = F.try_divide(F.col("total_historical_damage").cast("double"), F.lit(float(years))) * 10.0
    return F.when(F.col("recent_5yr_damage") > baseline, "INCREASING_RISK").otherwise("STABLE_OR_DECREASING")


def risk_zone() -> F.Column:
    """Preliminary risk zone: first matching rule wins, every comparison strict."""
    total = F.col("total_historical_damage")
    recent = F.col("recent_5yr_damage")
    severe = F.col("current_severe_threats")
    worst = F.col("worst_case_event")
    return (
        F.when(((total > 5e8) & (recent > 0.5 * total)) | (severe > 10)
               | ((worst > 1e8) & (F.col("recent_5yr_events") > 5)), "EXTREME_RISK_ZONE")
        .when((total > 1e8) | ((severe > 3) & (worst > 1e7)) | (recent > 0.3 * total), "HIGH_RISK_ZONE")
        .when((total > 1e7) | (F.col("total_historical_events") > 50), "MODERATE_RISK_ZONE")
        .otherwise("LOW_RISK_ZONE")
    )


def alert_priority(severe="current_severe_threats", activity="current_activity_level") -> F.Column:
    s, a = F.col(severe), F.col(activity)
    return F.when(s >= 5, "CRITICAL").when(s >= 2, "HIGH").when(a >= 10, "MEDIUM").otherwise("LOW")


def classify_profile(joined: DataFrame, as_of: datetime) -> DataFrame:
    out = joined.withColumns({
        "volatility_category": volatility_category(),
        "risk_trend": risk_trend(as_of),
        "damage_per_event": F.try_divide(
            F.col("total_historical_damage").cast("double"), F.col("total_historical_events").cast("double")),
        "annual_event_frequency": F.col("recent_5yr_events") / 5.0,
        "last_updated_timestamp": as_of_lit(as_of),
    })
    return out.withColumn("preliminary_risk_classification", risk_zone())


def enriched_location_master(summary: DataFrame, aged_reports: DataFrame,
                             as_of: datetime = DEFAULT_AS_OF,
                             hours: int = RECENT_HOURS) -> DataFrame:
    """County profile: history summary left-joined to recent activity on exact name and state.

    ``aged_reports`` needs only the report columns and ``hours_since_report``.
    """
    recent = recent_activity(aged_reports, hours).withColumnsRenamed({"county": "_rc", "state": "_rs"})
    j = summary.join(
        recent, (F.col("county_name") == F.col("_rc")) & (F.col("state") == F.col("_rs")), "left"
    )
    j = j.withColumns({
        "current_activity_level": F.coalesce("reports", F.lit(0)).cast("long"),
        "current_severe_threats": F.coalesce("severe_reports", F.lit(0)).cast("long"),
        "hours_since_activity": F.coalesce("hours_since_last_report", F.lit(NO_ACTIVITY_HOURS)).cast("long"),
    })
    return classify_profile(j, as_of).select(*PROFILE_COLUMNS)


def county_activity_normalized(summary: DataFrame, aged_reports: DataFrame,
                               as_of: datetime = DEFAULT_AS_OF,
                               hours: int = RECENT_HOURS) -> DataFrame:
    """The profile with report counties matched after case and edge-space folding."""
    r = aged_reports.where(F.col("hours_since_report") <= hours)
    recent = r.groupBy(fold("county").alias("_fc"), fold("state").alias("_fs")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("severity_category") == "SEVERE").alias("_sev"),
        F.min("hours_since_report").alias("_age"),
        F.size(F.collect_set(F.struct("county", "state"))).cast("long").alias("_variants"),
    )
    j = summary.join(
        recent, (fold("county_name") == F.col("_fc")) & (fold("state") == F.col("_fs")), "left"
    )
    j = j.withColumns({
        "current_activity_level": F.coalesce("_n", F.lit(0)).cast("long"),
        "current_severe_threats": F.coalesce("_sev", F.lit(0)).cast("long"),
        "hours_since_activity": F.coalesce("_age", F.lit(NO_ACTIVITY_HOURS)).cast("long"),
        "matched_variants": F.coalesce("_variants", F.lit(0)).cast("long"),
    })
    out = classify_profile(j, as_of)
    return out.select(*KEY, "current_activity_level", "current_severe_threats",
                      "hours_since_activity", "preliminary_risk_classification", "matched_variants")


def state_risk_rollup(profile: DataFrame) -> DataFrame:
    """Counties per state and risk zone with damage, activity and trend totals."""
    return profile.groupBy("state", "preliminary_risk_classification").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("total_historical_damage").cast("long").alias("total_damage"),
        F.sum("recent_5yr_damage").cast("long").alias("recent_damage"),
        F.count_if(F.col("current_activity_level") > 0).alias("active_counties"),
        F.sum("current_severe_threats").cast("long").alias("severe_threats"),
        F.count_if(F.col("risk_trend") == "INCREASING_RISK").alias("increasing_trend"),
        F.count_if(F.col("volatility_category") == "HIGH_VOLATILITY").alias("high_volatility"),
    )


def top_damage_counties_by_state(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` counties with the largest lifetime damage in each state."""
    w = Window.partitionBy("state").orderBy(
        F.col("total_historical_damage").desc(), F.col("total_historical_events").desc(),
        F.col("county_name").asc(), F.col("county_fips").asc(),
    )
    ranked = summary.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "state", F.col("rank").cast("int"), "county_fips", "county_name",
        "total_historical_damage", "total_historical_events", "worst_case_event",
    )


def state_peer_comparison(profile: DataFrame) -> DataFrame:
    """Percentile rank of each county within its state, and damage against the state median."""
    by_state = Window.partitionBy("state")

    def pct(c):
        w = Window.partitionBy("state").orderBy(F.col(c).asc_nulls_first())
        n = F.count(F.lit(1)).over(by_state)
        smaller = F.rank().over(w) - 1
        return F.when(n == 1, F.lit(0.0)).otherwise(smaller / (n - 1).cast("double"))

    out = profile.select(
        *KEY, "total_historical_damage",
        F.count(F.lit(1)).over(by_state).alias("state_counties"),
        pct("total_historical_damage").alias("damage_pct"),
        pct("total_historical_events").alias("events_pct"),
        pct("recent_5yr_damage").alias("recent_pct"),
        pct("current_activity_level").alias("activity_pct"),
        F.median("total_historical_damage").over(by_state).alias("_median"),
    )
    return out.select(
        *KEY, "state_counties", "damage_pct", "events_pct", "recent_pct", "activity_pct",
        F.when(F.col("_median") != 0, F.col("total_historical_damage") / F.col("_median"))
        .alias("damage_vs_state_median"),
    )


def zone_changes_between_runs(old_profile: DataFrame, new_profile: DataFrame) -> DataFrame:
    """Counties whose risk zone or alert priority differs between two runs."""
    def side(p, tag):
        return p.select(
            *KEY,
            F.col("preliminary_risk_classification").alias(f"{tag}_zone"),
            alert_priority().alias(f"{tag}_priority"),
            F.col("current_activity_level").alias(f"{tag}_activity"),
        )

    old = side(old_profile, "old")
    new = side(new_profile, "new").withColumnsRenamed({k: f"_n_{k}" for k in KEY})
    cond = None
    for k in KEY:
        c = F.col(k).eqNullSafe(F.col(f"_n_{k}"))
        cond = c if cond is None else cond & c
    j = old.join(new, cond, "full").withColumns(
        {k: F.coalesce(F.col(k), F.col(f"_n_{k}")) for k in KEY})
    changed = (~F.col("old_zone").eqNullSafe(F.col("new_zone"))) | (
        ~F.col("old_priority").eqNullSafe(F.col("new_priority")))
    return j.where(changed).select(*KEY, "old_zone", "new_zone", "old_priority", "new_priority",
                                   "old_activity", "new_activity")


def sample_counties(profile: DataFrame, fraction: float) -> DataFrame:
    """Counties kept by a hash of their triple, the same in every run and table.

    A county is kept when its hash falls below ``fraction`` of the hash
    range, so a county kept at one fraction is kept at every larger one.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    if fraction == 1:
        return profile
    h = F.conv(F.substring(F.sha2(F.to_json(F.struct(*[F.col(k) for k in KEY])), 256), 1, 13), 16, 10)
    bound = int(fraction * (16 ** 13))
    return profile.where(h.cast("long") < F.lit(bound))
