"""Preliminary spot-report jobs: standardise the three feeds and derive activity.

The feeds differ only in their measure column, so each is mapped to one
report layout with narrow projections and the three are unioned. Windows
that chain reports and count grid density partition by state and UTC date;
those partitions are bounded by a day's reports of one state.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.config import DEFAULT_AS_OF, RECENT_HOURS
from galecast.functions.columns import (
    MICROS_PER_HOUR,
    as_of_lit,
    cell,
    fold,
    utc_date,
    whole_hours_between,
)

REPORT_COLUMNS = [
    "report_type", "timestamp", "report_date", "report_hour_utc", "severity_measure",
    "severity_unit", "location", "county", "state", "latitude", "longitude", "comments",
    "report_point", "from_social_media", "has_photo_evidence", "severity_category",
    "report_quality_score",
]

# Severity thresholds per report type: (SEVERE at or above, MODERATE at or above).
SEVERITY_THRESHOLDS = {"HAIL": (2.0, 1.0), "TORNADO": (3.0, 1.0), "WIND": (75.0, 58.0)}

# Comment keywords that count as evidence, per report type.
EVIDENCE_WORDS = {"HAIL": ["PHOTO"], "TORNADO": ["PHOTO", "VIDEO"], "WIND": ["MEASURED", "ASOS"]}

SOCIAL_WORDS = "SOCIAL MEDIA"

# Storm-system chains: a report joins the previous one when at most this many whole hours passed.
CHAIN_GAP_HOURS = 6


def _mentions(words):
    upper = F.upper(F.col("comments"))
    test = None
    for w in words:
        t = upper.contains(w)
        test = t if test is None else (test | t)
    return F.coalesce(test, F.lit(False))


def tornado_scale_code(f_scale) -> F.Column:
    """EFn, EF-n or Fn (case-blind, not trimmed) map to n + 1 for n in 0..5; anything else 0."""
    up = F.upper(f_scale)
    expr = F.lit(0.0)
    for n in range(5, -1, -1):
        expr = F.when(up.isin(f"EF{n}", f"EF-{n}", f"F{n}"), F.lit(float(n + 1))).otherwise(expr)
    return expr


def _standard(df: DataFrame, report_type: str, measure, unit: str) -> DataFrame:
    return df.select(
        F.lit(report_type).alias("report_type"),
        "timestamp",
        utc_date("timestamp").alias("report_date"),
        F.col("time").alias("report_hour_utc"),
        measure.cast("double").alias("severity_measure"),
        F.lit(unit).alias("severity_unit"),
        "location", "county", "state", "latitude", "longitude", "comments", "report_point",
        _mentions([SOCIAL_WORDS]).alias("from_social_media"),
        _mentions(EVIDENCE_WORDS[report_type]).alias("has_photo_evidence"),
    )


def standardize_hail(hail: DataFrame) -> DataFrame:
    return _standard(hail, "HAIL", F.col("size") / 100.0, "inches")


def standardize_tornado(tornado: DataFrame) -> DataFrame:
    t = tornado.where(F.col("f_scale").isNotNull())
    return _standard(t, "TORNADO", tornado_scale_code(F.col("f_scale")), "f_scale")


def standardize_wind(wind: DataFrame, as_written: bool = False) -> DataFrame:
    """Wind speed in mph, missing as 0; ``as_written`` reproduces a measure that is always 0."""
    measure = F.lit(0.0) if as_written else F.coalesce(F.col("speed"), F.lit(0))
    return _standard(wind, "WIND", measure, "mph")


def severity_category(report_type="report_type", measure="severity_measure") -> F.Column:
    rt, m = F.col(report_type), F.col(measure)
    out = None
    for t, (severe, moderate) in SEVERITY_THRESHOLDS.items():
        level = (F.when(m >= severe, "SEVERE").when(m >= moderate, "MODERATE").otherwise("MINOR"))
        out = F.when(rt == t, level) if out is None else out.when(rt == t, level)
    return out


def load_report_feeds(hail: DataFrame, tornado: DataFrame, wind: DataFrame,
                      as_written: bool = False) -> DataFrame:
    """The three feeds in one report layout, repeats kept, scale-less tornado rows dropped."""
    u = standardize_hail(hail).unionByName(standardize_tornado(tornado)).unionByName(
        standardize_wind(wind, as_written)
    )
    u = u.withColumns({
        "severity_category": severity_category(),
        "report_quality_score": (
            F.when(F.col("from_social_media"), 1).otherwise(2)
            + F.when(F.col("has_photo_evidence"), 2).otherwise(0)
        ).cast("int"),
    })
    return u.select(*REPORT_COLUMNS)


def with_previous_report(reports: DataFrame) -> DataFrame:
    """Adds ``previous_event_time``, the time of the report before each one in its state and UTC date.

    Reports are ordered within each hour only, so a busy day of a state is
    spread over 24 tasks. The first report of an hour follows the last one of
    the nearest earlier hour that has any.
    """
    day, hour = ["state", "report_date"], F.hour("timestamp")
    in_hour = Window.partitionBy(*day, "_hour").orderBy(*[
        F.col(c).asc_nulls_first() for c in ("timestamp", "report_type", "location", "latitude", "longitude", "comments",
                                             "county", "report_hour_utc", "report_point", "severity_measure")])
    last = reports.groupBy(*day, hour.alias("_hour")).agg(F.max("timestamp").alias("_last"))
    # At most 24 rows a day.
    before = last.select(*[F.col(c).alias(f"_b_{c}") for c in day], F.col("_hour").alias("_b_hour"),
                         F.lag("_last").over(Window.partitionBy(*day).orderBy("_hour")).alias("_before"))
    same_hour = F.col("_hour") == F.col("_b_hour")
    for c in day:
        same_hour &= F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    out = reports.withColumn("_hour", hour).withColumn("_in_hour", F.lag("timestamp").over(in_hour)).join(
        before, same_hour, "left")
    return out.withColumn("previous_event_time", F.coalesce("_in_hour", "_before")).select(
        *reports.columns, "previous_event_time")


def event_reports_master(reports: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reports with storm-chain flag, one-degree density, age and build time.

    Chains are ordered within (state, UTC date) and never cross a day.
    """
    with_previous = with_previous_report(reports)
    # Density is a plain grouped count joined back: the count is combined
    # map-side, so a crowded cell is never gathered into one window partition.
    cell_keys = ["state", "report_date", "_cell_lat", "_cell_lon"]
    with_cells = with_previous.withColumns({"_cell_lat": cell("latitude"), "_cell_lon": cell("longitude")})
    counts = reports.withColumns({"_cell_lat": cell("latitude"), "_cell_lon": cell("longitude")}).groupBy(*cell_keys).agg(F.count(F.lit(1)).alias("local_event_density"))
    counts = counts.withColumnsRenamed({k: f"_d{k}" for k in cell_keys})
    on = None
    for k in cell_keys:
        c = F.col(k).eqNullSafe(F.col(f"_d{k}"))
        on = c if on is None else on & c
    out = with_cells.join(counts, on, "left").drop(*cell_keys[2:], *[f"_d{k}" for k in cell_keys])
    gap = whole_hours_between("previous_event_time", "timestamp")
    out = out.withColumns({
        "part_of_storm_system": F.coalesce(gap <= CHAIN_GAP_HOURS, F.lit(False)),
        "hours_since_report": whole_hours_between("timestamp", as_of_lit(as_of)),
        "last_updated_timestamp": as_of_lit(as_of),
    })
    return out.select(
        *REPORT_COLUMNS, "previous_event_time", "local_event_density",
        "part_of_storm_system", "hours_since_report", "last_updated_timestamp",
    )


def with_report_age(reports: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Reports with their age in whole hours at build time."""
    return reports.withColumn("hours_since_report", whole_hours_between("timestamp", as_of_lit(as_of)))


def recent_reports(master: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Reports at most ``hours`` old at build time (reports dated later included)."""
    return master.where(F.col("hours_since_report") <= hours)


def recent_report_summary(master: DataFrame, hours: int = RECENT_HOURS,
                          group=("county", "state")) -> DataFrame:
    """Per county and state: counts and signals of the last ``hours`` of reports."""
    r = recent_reports(master, hours)
    cat = F.col("severity_category")
    return r.groupBy(*group).agg(
        F.count(F.lit(1)).alias("preliminary_report_count_30d"),
        F.size(F.collect_set("report_type")).cast("long").alias("active_threat_types"),
        F.count_if(cat == "SEVERE").alias("severe_reports_30d"),
        F.count_if(cat == "MODERATE").alias("moderate_reports_30d"),
        F.avg("report_quality_score").alias("avg_report_quality"),
        F.count_if(F.col("from_social_media")).alias("social_media_reports"),
        F.count_if(F.col("part_of_storm_system")).alias("system_events_count"),
        F.max("local_event_density").alias("max_event_clustering"),
        F.max("timestamp").alias("last_report_timestamp"),
        F.min("hours_since_report").alias("hours_since_last_report"),
    )


def recent_activity(aged_reports: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """Per county and state: number, severe number and least age of the last ``hours`` of reports."""
    return recent_reports(aged_reports, hours).groupBy("county", "state").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("severity_category") == "SEVERE").alias("severe_reports"),
        F.min("hours_since_report").alias("hours_since_last_report"))


def activity_at(reports: DataFrame, moments: DataFrame, hours: int = RECENT_HOURS) -> DataFrame:
    """``recent_activity`` as seen at many clocks: counts for each (``county``, ``state``, ``at``) of ``moments``.

    Reports and clocks are put on one time line per county, which holds
    distinct instants only, so the work doesn't grow with reports times clocks.
    """
    severe = F.count_if(F.col("severity_category") == "SEVERE")
    counted = reports.groupBy("county", "state", F.unix_micros("timestamp").alias("_time")).agg(
        F.count(F.lit(1)).alias("_n"), severe.alias("_severe"))
    # A report counts while its age in whole hours is at most ``hours``.
    start = F.unix_micros("at") - (hours + 1) * MICROS_PER_HOUR
    line = counted.unionByName(moments.distinct().withColumn("_time", start), allowMissingColumns=True)
    # Latest first, so that Spark keeps a running total; a frame up to the last row is added up anew for every row.
    later = Window.partitionBy("county", "state").orderBy(F.desc("_time")).rangeBetween(Window.unboundedPreceding, -1)
    return line.select("county", "state", "at", *[
        F.coalesce(F.sum(c).over(later), F.lit(0)).alias(name) for c, name in (
            ("_n", "reports"), ("_severe", "severe_reports"))]).where(F.col("at").isNotNull())


def _feed_defects(df: DataFrame, feed: str, measure: str, as_of: datetime,
                  unmapped) -> DataFrame:
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    w = F.col("copies")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, w).otherwise(0)), F.lit(0)).cast("long")

    total = F.coalesce(F.sum(w), F.lit(0))
    return copies.agg(
        total.cast("long").alias("total_rows"),
        (total - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        weighted(F.col(measure).isNull()).alias("null_measure"),
        weighted(unmapped).alias("unmapped_measure"),
        weighted(F.col("county").isNull()).alias("null_county"),
        weighted(F.col("state").isNull()).alias("null_state"),
        weighted(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("null_coordinates"),
        weighted(F.col("timestamp") > as_of_lit(as_of)).alias("future_rows"),
        weighted(~F.coalesce(F.col("time").rlike("^[0-9]{4}$"), F.lit(False))).alias("unknown_time"),
    ).select(F.lit(feed).alias("feed"), "*")


def report_feed_quality(hail: DataFrame, tornado: DataFrame, wind: DataFrame,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per feed: repeats, missing measures, unmapped tornado codes, missing places, future rows."""
    unmapped_tornado = F.col("f_scale").isNotNull() & (tornado_scale_code(F.col("f_scale")) == 0)
    return (
        _feed_defects(hail, "HAIL", "size", as_of, F.lit(False))
        .unionByName(_feed_defects(tornado, "TORNADO", "f_scale", as_of, unmapped_tornado))
        .unionByName(_feed_defects(wind, "WIND", "speed", as_of, F.lit(False)))
    )


def daily_report_counts(reports: DataFrame) -> DataFrame:
    """Daily counts per state and report type, with severe, moderate and social counts."""
    cat = F.col("severity_category")
    return reports.groupBy("state", "report_date", "report_type").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(cat == "SEVERE").alias("severe"),
        F.count_if(cat == "MODERATE").alias("moderate"),
        F.count_if(F.col("from_social_media")).alias("social"),
        F.max("severity_measure").alias("max_measure"),
    )


def storm_system_chains(reports: DataFrame) -> DataFrame:
    """Runs of reports per state and day whose gaps stay at most six whole hours.

    Reports of one instant always share a run, so they are added up first and
    only distinct instants are put in order.
    """
    day = ["state", "report_date"]
    instants = reports.where(F.col("state").isNotNull()).groupBy(*day, "timestamp").agg(
        F.count(F.lit(1)).alias("reports"), F.collect_set("report_type").alias("_types"),
        F.count_if(F.col("severity_category") == "SEVERE").alias("severe"))
    w = Window.partitionBy(*day).orderBy("timestamp")
    prev = F.lag("timestamp").over(w)
    starts = instants.withColumn(
        "_new", F.when(prev.isNull() | (whole_hours_between(prev, "timestamp") > CHAIN_GAP_HOURS), 1).otherwise(0)
    )
    chained = starts.withColumn(
        "_chain", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    # Three report types at most at each of a day's instants.
    types = F.array_sort(F.array_distinct(F.flatten(F.collect_set("_types"))))
    return chained.groupBy(*day, "_chain").agg(
        F.min("timestamp").alias("chain_start"),
        F.max("timestamp").alias("chain_end"),
        F.sum("reports").alias("reports"),
        F.array_join(types, ", ").alias("report_types"),
        F.sum("severe").alias("severe"),
    ).drop("_chain")


def grid_cell_hotspots(master: DataFrame, hours: int = RECENT_HOURS, k: int = 20) -> DataFrame:
    """The ``k`` busiest one-degree cells of recent reports, with severe and state counts."""
    r = recent_reports(master, hours).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    cells = r.groupBy(cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("severity_category") == "SEVERE").alias("severe"),
        F.size(F.collect_set("state")).cast("long").alias("states"),
    )
    top = cells.orderBy(
        F.col("reports").desc(), F.col("severe").desc(), F.col("cell_lat"), F.col("cell_lon")
    ).limit(k)
    w = Window.orderBy(F.col("reports").desc(), F.col("severe").desc(), "cell_lat", "cell_lon")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cell_lat", "cell_lon",
                      "reports", "severe", "states")


def approx_active_counties_by_state_day(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Reports and an HyperLogLog++ estimate of distinct reporting counties per state and day."""
    r = reports.where(F.col("county").isNotNull())
    return r.groupBy("state", "report_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.approx_count_distinct("county", rsd).alias("est"),
    ).select(
        "state", "report_date", "reports",
        F.least(F.greatest(F.col("est"), F.lit(1)), F.col("reports")).cast("long").alias("counties"),
    )


def report_county_match_audit(master: DataFrame, history: DataFrame,
                              hours: int = RECENT_HOURS) -> DataFrame:
    """Recent reports per state that find their county in the history, exactly and loosely.

    Reports are counted by county first, so the names are matched once for each county.
    """
    r = recent_reports(master, hours).groupBy("county", "state").agg(F.count(F.lit(1)).alias("_n"))
    names = history.select("county_name", "state").distinct()
    exact = names.select(F.col("county_name").alias("_en"), F.col("state").alias("_es"),
                         F.lit(True).alias("_exact"))
    loose = names.select(fold("county_name").alias("_ln"), fold("state").alias("_ls")).distinct() \
        .withColumn("_loose", F.lit(True))
    j = r.join(exact, (F.col("county") == F.col("_en")) & (F.col("state") == F.col("_es")), "left")
    j = j.join(loose, (fold("county") == F.col("_ln")) & (fold("state") == F.col("_ls")), "left")
    return j.groupBy("state").agg(
        F.sum("_n").alias("reports"),
        *[F.sum(F.when(found, F.col("_n")).otherwise(0)).cast("long").alias(name) for name, found in (
            ("exact_matches", F.col("_exact").isNotNull()), ("loose_matches", F.col("_loose").isNotNull()),
            ("null_county", F.col("county").isNull()))],
    ).withColumn("unmatched", F.col("reports") - F.col("loose_matches"))
