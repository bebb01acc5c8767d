"""County history jobs over the storm-event record.

``historical_risk_master`` is the base table: one row per county, month and
event type with damage, casualty, magnitude and duration aggregates plus
per-county trend windows. The other functions summarise it or audit the raw
record. All aggregations are partial (map-side) first, so a county holding a
large share of the events never lands whole on one task; the trend windows
run on the aggregated rows, whose number per county is bounded by months x
event types, not by event volume.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galecast.config import DEFAULT_AS_OF, HISTORY_END_YEAR, HISTORY_START_YEAR, KEY
from galecast.functions.columns import (
    as_of_lit,
    civil_year_month,
    fold,
    hour_boundaries,
    row_fingerprint,
    sorted_join,
    zero_if_null,
)
from galecast.sources.schemas import STORM_EVENTS
from galecast.sources.tables import KeyedTable, VersionedTable, write_apart

EVENT_COLUMNS = STORM_EVENTS.fieldNames()

HISTORY_GROUP = [
    "state_fips_code", "county_fips", "county_name", "state",
    "event_year", "event_month", "year_month", "event_type",
]
HISTORY_KEY = ["state_fips_code", *KEY, "year_month", "event_type"]

HISTORY_COLUMNS = [
    *HISTORY_GROUP,
    "event_count", "total_property_damage", "total_crop_damage", "total_damage",
    "avg_damage_per_event", "max_single_event_damage", "total_deaths", "total_injuries",
    "avg_magnitude", "max_magnitude", "tornado_scales_observed",
    "avg_event_duration_hours", "max_event_duration_hours",
    "rolling_3yr_avg_damage", "previous_year_damage", "cumulative_historical_damage",
    "year_over_year_change_pct", "seasonal_risk_period", "last_updated_timestamp",
]


def event_impact(events: DataFrame) -> DataFrame:
    """Per event: damage, deaths and injuries with missing parts counted as 0."""
    return events.withColumns({
        "damage": zero_if_null("damage_property") + zero_if_null("damage_crops"),
        "deaths": zero_if_null("deaths_direct") + zero_if_null("deaths_indirect"),
        "injuries": zero_if_null("injuries_direct") + zero_if_null("injuries_indirect"),
    })


def monthly_aggregates(shards: DataFrame) -> DataFrame:
    """County x month x event-type aggregates of events with a county code."""
    ev = event_impact(shards.where(F.col("cz_fips_code").isNotNull()))
    ev = ev.select(
        "state_fips_code",
        F.col("cz_fips_code").alias("county_fips"),
        F.col("cz_name").alias("county_name"),
        "state",
        F.year("event_begin_time").alias("event_year"),
        F.month("event_begin_time").alias("event_month"),
        civil_year_month("event_begin_time").alias("year_month"),
        "event_type",
        zero_if_null("damage_property").alias("property_damage"),
        zero_if_null("damage_crops").alias("crop_damage"),
        "damage", "deaths", "injuries", "magnitude", "tor_f_scale",
        hour_boundaries("event_begin_time", "event_end_time").alias("duration_hours"),
    )
    # Tornado scales are few, so grouping by them first leaves plain sums and
    # maxima over the events; the sets are collected from that small result.
    by_scale = ev.groupBy(*HISTORY_GROUP, "tor_f_scale").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("property_damage").alias("property_damage"), F.sum("crop_damage").alias("crop_damage"),
        F.sum("damage").alias("damage"), F.max("damage").alias("max_damage"),
        F.sum("deaths").alias("deaths"), F.sum("injuries").alias("injuries"),
        F.sum("magnitude").alias("magnitude"), F.count("magnitude").alias("magnitudes"),
        F.max("magnitude").alias("max_magnitude"),
        F.sum("duration_hours").alias("hours"), F.count("duration_hours").alias("durations"),
        F.max("duration_hours").alias("max_hours"),
    )
    return by_scale.groupBy(*HISTORY_GROUP).agg(
        F.sum("events").alias("event_count"),
        F.sum("property_damage").alias("total_property_damage"),
        F.sum("crop_damage").alias("total_crop_damage"),
        F.sum("damage").alias("total_damage"),
        (F.sum("damage") / F.sum("events")).alias("avg_damage_per_event"),
        F.max("max_damage").alias("max_single_event_damage"),
        F.sum("deaths").alias("total_deaths"),
        F.sum("injuries").alias("total_injuries"),
        F.try_divide(F.sum("magnitude"), F.sum("magnitudes")).alias("avg_magnitude"),
        F.max("max_magnitude").alias("max_magnitude"),
        sorted_join(F.collect_set("tor_f_scale")).alias("tornado_scales_observed"),
        F.try_divide(F.sum("hours"), F.sum("durations")).alias("avg_event_duration_hours"),
        F.max("max_hours").cast("long").alias("max_event_duration_hours"),
    )


def add_trend_columns(monthly: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rolling mean, 12-row lag and running total per county, plus season and clock.

    The rolling frame and the lag count rows (months with several event
    types give several rows); the running total covers whole months. Both
    windows share one partitioning, so Spark plans a single exchange.
    """
    by_row = Window.partitionBy(*KEY).orderBy("year_month", "event_type", "state_fips_code")
    by_month = Window.partitionBy(*KEY).orderBy("year_month")
    out = monthly.withColumns({
        "rolling_3yr_avg_damage": F.avg("total_damage").over(by_row.rowsBetween(-35, 0)),
        "previous_year_damage": F.lag("total_damage", 12).over(by_row),
        "cumulative_historical_damage": F.sum("total_damage").over(by_month),
    })
    prev = F.col("previous_year_damage")
    out = out.withColumns({
        "year_over_year_change_pct": F.when(
            prev > 0, (F.col("total_damage") - prev) / prev.cast("double") * 100.0
        ),
        "seasonal_risk_period": F.when(
            F.col("event_month").between(4, 10), F.lit("HIGH_SEASON")
        ).otherwise(F.lit("LOW_SEASON")),
        "last_updated_timestamp": as_of_lit(as_of),
    })
    return out.select(*HISTORY_COLUMNS)


def historical_risk_master(shards: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The county x month x event-type history table with trend columns."""
    return add_trend_columns(monthly_aggregates(shards), as_of)


def county_history_summary(history: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Lifetime per-county figures of the history table.

    Distinct counts use ``size(collect_set)``: the sets are bounded by months
    and event types, and this avoids the row expansion of several
    ``count(DISTINCT)`` in one aggregate. Rows are ranked by damage first, so
    only three of a county are ever collected.
    """
    y = as_of.year
    recent = F.col("event_year") >= F.lit(y - 5)
    by_damage = Window.partitionBy(*KEY).orderBy(F.desc("total_damage"), "event_type")
    top_rows = F.array_sort(F.collect_list(F.when(F.col("_place") <= 3, F.struct(
        (-F.col("total_damage")).alias("neg_damage"), F.col("event_type")))))
    out = history.withColumn("_place", F.row_number().over(by_damage)).groupBy(*KEY).agg(
        F.size(F.collect_set("year_month")).cast("long").alias("months_with_events"),
        F.size(F.collect_set("event_type")).cast("long").alias("event_type_diversity"),
        F.sum("event_count").alias("total_historical_events"),
        F.sum("total_damage").alias("total_historical_damage"),
        F.stddev_samp("total_damage").alias("damage_volatility"),
        F.max("max_single_event_damage").alias("worst_case_event"),
        F.sum("total_deaths").alias("total_historical_deaths"),
        F.sum("total_injuries").alias("total_historical_injuries"),
        F.sum(F.when(recent, F.col("total_damage")).otherwise(F.lit(0))).cast("long").alias("recent_5yr_damage"),
        F.sum(F.when(recent, F.col("event_count")).otherwise(F.lit(0))).cast("long").alias("recent_5yr_events"),
        sorted_join(F.collect_set("seasonal_risk_period")).alias("seasonal_patterns"),
        top_rows.alias("top_rows"),
    )
    months = (y - HISTORY_START_YEAR) * 12
    out = out.withColumns({
        "avg_monthly_damage": F.try_divide(
            F.col("total_historical_damage").cast("double"), F.lit(float(months))
        ),
        "top_damage_event_types": F.transform(
            "top_rows",
            lambda r: F.struct(
                r["event_type"].alias("event_type"),
                (-r["neg_damage"]).cast("long").alias("total_damage"),
            ),
        ),
    })
    return out.select(
        *KEY, "months_with_events", "event_type_diversity", "total_historical_events",
        "total_historical_damage", "avg_monthly_damage", "damage_volatility", "worst_case_event",
        "total_historical_deaths", "total_historical_injuries", "recent_5yr_damage",
        "recent_5yr_events", "seasonal_patterns", "top_damage_event_types",
    )


RETURN_PERIODS = [5, 10, 25, 50]


def loss_return_periods(history: DataFrame, first_year: int = HISTORY_START_YEAR, last_year: int = 2024) -> DataFrame:
    """Mean yearly loss, and the loss reached once in 5, 10, 25 and 50 years, per county, state and nationwide.

    Years without events count as years without loss. With n full years, the
    N-year loss is the k-th largest yearly loss, k = (n + 1) / N rounded down.
    """
    n = last_year - first_year + 1
    yearly = history.where(F.col("event_year").between(first_year, last_year)).groupBy(*KEY, "event_year").agg(
        F.sum("total_damage").alias("loss"))
    scopes = yearly.withColumn("_scope", F.explode(F.array(
        F.struct(F.lit("COUNTY").alias("scope"), *KEY),
        F.struct(F.lit("STATE").alias("scope"), F.lit(None).cast("string").alias("county_fips"),
                 F.lit(None).cast("string").alias("county_name"), "state"),
        F.struct(F.lit("ALL").alias("scope"), *[F.lit(None).cast("string").alias(c) for c in KEY]))))
    # At most one number per year is collected for a scope.
    losses = scopes.groupBy("_scope", "event_year").agg(F.sum("loss").alias("loss")).groupBy("_scope").agg(
        F.collect_list("loss").alias("_losses"), F.sum("loss").alias("_sum"),
        F.count_if(F.col("loss") > 0).cast("int").alias("loss_years"))
    quiet = F.array_repeat(F.lit(0).cast("long"), F.lit(n) - F.size("_losses"))
    ranked = F.sort_array(F.concat("_losses", quiet), asc=False)
    rows = losses.withColumn("_ranked", ranked).withColumn(
        "return_period", F.explode(F.array(*[F.lit(p) for p in RETURN_PERIODS if p <= n + 1])))
    place = F.floor(F.lit(n + 1) / F.col("return_period")).cast("int")
    return rows.select("_scope.*", "return_period", F.element_at("_ranked", place).alias("loss"),
                       (F.col("_sum") / F.lit(float(n))).alias("average_annual_loss"), "loss_years")


def _best_version():
    """A row as a struct whose minimum is the version to keep: latest file, then largest damage, then smallest rest."""
    rest = [c for c in EVENT_COLUMNS if c not in ("event_id", "shard_year", "damage_property", "damage_crops")]
    return F.struct(
        (-F.col("shard_year")).alias("_file"),
        F.col("damage_property").isNull().alias("_p0"), (-F.col("damage_property")).alias("_p1"),
        F.col("damage_crops").isNull().alias("_c0"), (-F.col("damage_crops")).alias("_c1"),
        *rest, "shard_year", "damage_property", "damage_crops")


def resolved_storm_events(shards: DataFrame) -> DataFrame:
    """One row per event id, repeats and corrections resolved, with its numbers of versions and deliveries.

    Names and event types are trimmed and upper-cased first. Rows without a
    county code are no versions; an event that has only such rows keeps its
    best one with ``versions`` 0. Equal rows are combined before the shuffle,
    so an id delivered very often stays small.
    """
    rows = shards.withColumns({"cz_name": fold("cz_name"), "event_type": fold("event_type")}).select(*EVENT_COLUMNS)
    coded = F.col("cz_fips_code").isNotNull()
    distinct = rows.select("event_id", coded.alias("_coded"), *row_fingerprint(EVENT_COLUMNS),
                           _best_version().alias("_row")).groupBy("event_id", "_coded", "_fp1", "_fp2").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("_row").alias("_row"))
    events = distinct.groupBy("event_id").agg(
        F.min(F.struct((~F.col("_coded")).alias("_uncoded"), "_row")).alias("_best"),
        F.count_if("_coded").alias("versions"), F.sum("_copies").alias("deliveries"))
    return events.select("event_id", *[F.col(f"_best._row.{c}").alias(c) for c in EVENT_COLUMNS[1:]],
                         "versions", "deliveries")


def corrected_storm_events(shards: DataFrame, root: str) -> DataFrame:
    """Write the clean event table, and the events without a county code to their own table, under ``root``.

    Returns the clean table, re-read from ``root/events``; the others are in
    ``root/without_county``. A later run replaces both.
    """
    tables = {name: VersionedTable(shards.sparkSession, f"{root}/{name}") for name in ("events", "without_county")}
    place = F.when(F.col("versions") > 0, "events").otherwise("without_county")
    write_apart(resolved_storm_events(shards).withColumn("_table", place), "_table", tables)
    return tables["events"].read()


def calendar_damage_trends(history: DataFrame) -> DataFrame:
    """Monthly county damage with calendar-true 36-month mean and 12-month lag.

    Windows range over a month index, so missing months count as absent
    rather than shifting the frame as the row-based trend columns do.
    """
    monthly = history.groupBy(*KEY, "year_month").agg(
        F.sum("total_damage").alias("monthly_damage"),
        F.sum("event_count").alias("month_events"),
    )
    idx = (F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int"))
    monthly = monthly.withColumn("_m", idx)
    w = Window.partitionBy(*KEY).orderBy("_m")
    out = monthly.withColumns({
        "rolling_36m_avg_damage": F.avg("monthly_damage").over(w.rangeBetween(-35, 0)),
        "previous_year_damage": F.sum("monthly_damage").over(w.rangeBetween(-12, -12)),
    })
    prev = F.col("previous_year_damage")
    out = out.withColumn(
        "change_pct",
        F.when(prev > 0, (F.col("monthly_damage") - prev) / prev.cast("double") * 100.0),
    )
    return out.select(
        *KEY, "year_month", "monthly_damage", "month_events",
        "rolling_36m_avg_damage", F.col("previous_year_damage").cast("long"), "change_pct",
    )


def county_seasonality(history: DataFrame) -> DataFrame:
    """Month-of-year events and damage per county with shares of the county total."""
    per_month = history.groupBy(*KEY, "event_month").agg(
        F.sum("event_count").alias("events"), F.sum("total_damage").alias("damage")
    )
    w = Window.partitionBy(*KEY)
    tot_d = F.sum("damage").over(w)
    tot_e = F.sum("events").over(w)
    return per_month.select(
        *KEY, "event_month", "events", "damage",
        F.when(tot_d != 0, F.col("damage") / tot_d.cast("double")).alias("damage_share"),
        (F.col("events") / tot_e.cast("double")).alias("event_share"),
    )


def county_event_type_mix(history: DataFrame) -> DataFrame:
    """Share of each event type in a county's events and damage, with a damage rank."""
    per_type = history.groupBy(*KEY, "event_type").agg(
        F.sum("event_count").alias("events"), F.sum("total_damage").alias("damage")
    )
    w = Window.partitionBy(*KEY)
    tot_d = F.sum("damage").over(w)
    rank_w = Window.partitionBy(*KEY).orderBy(F.col("damage").desc(), F.col("event_type").asc())
    return per_type.select(
        *KEY, "event_type", "events", "damage",
        (F.col("events") / F.sum("events").over(w).cast("double")).alias("event_share"),
        F.when(tot_d != 0, F.col("damage") / tot_d.cast("double")).alias("damage_share"),
        F.row_number().over(rank_w).alias("type_rank"),
    )


def hazard_name(c="event_type"):
    """Hazard label: event type upper-cased and trimmed (old spellings stay apart)."""
    return fold(c)


def hazard_type_yearly_trends(shards: DataFrame) -> DataFrame:
    """Nationwide events, damage, casualties and distinct counties per hazard and year.

    Distinct counties are counted by grouping on the county first, which
    keeps both aggregation steps partial and avoids a distinct expansion.
    """
    ev = event_impact(shards.where(F.col("cz_fips_code").isNotNull())).select(
        hazard_name().alias("hazard"),
        F.year("event_begin_time").alias("event_year"),
        "cz_fips_code", "cz_name", "state", "damage", "deaths", "injuries",
    )
    per_county = ev.groupBy("hazard", "event_year", "cz_fips_code", "cz_name", "state").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("damage").alias("total_damage"),
        F.sum("deaths").alias("total_deaths"),
        F.sum("injuries").alias("total_injuries"),
    )
    return per_county.groupBy("hazard", "event_year").agg(
        F.sum("events").cast("long").alias("events"),
        F.sum("total_damage").cast("long").alias("total_damage"),
        F.sum("total_deaths").cast("long").alias("total_deaths"),
        F.sum("total_injuries").cast("long").alias("total_injuries"),
        F.count(F.lit(1)).alias("counties"),
    )


def casualty_summary_by_state_year(shards: DataFrame) -> DataFrame:
    """Deaths, injuries and casualty-causing events per state and year."""
    ev = event_impact(shards)
    return ev.groupBy("state", F.year("event_begin_time").alias("event_year")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if((F.col("deaths") + F.col("injuries")) > 0).alias("casualty_events"),
        F.sum("deaths").alias("deaths"),
        F.sum("injuries").alias("injuries"),
    )


def storm_data_quality(events: DataFrame) -> DataFrame:
    """Per yearly file: missing codes, repeats, bad durations and late filings.

    Repeated rows are found by grouping on a 128-bit row fingerprint (see
    ``row_fingerprint``) rather than on every column, so the long narrative
    text never crosses the network. The per-row defect flags are functions
    of the row, so they are carried through that grouping weighted by the
    copy count and the table is shuffled once.
    """
    cols = events.columns
    flagged = events.select(
        "shard_year", "event_id", *row_fingerprint(cols),
        F.col("cz_fips_code").isNull().alias("_null_code"),
        F.col("event_end_time").isNull().alias("_null_end"),
        F.coalesce(F.col("event_end_time") < F.col("event_begin_time"), F.lit(False)).alias("_end_before"),
        F.coalesce(F.year("event_begin_time") != F.col("shard_year"), F.lit(False)).alias("_late"),
    )
    copies = flagged.groupBy("shard_year", "event_id", "_fp1", "_fp2").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("_null_code").alias("_null_code"), F.max("_null_end").alias("_null_end"),
        F.max("_end_before").alias("_end_before"), F.max("_late").alias("_late"),
    )

    def weighted(flag):
        return F.sum(F.when(F.col(flag), F.col("copies")).otherwise(0))

    per_id = copies.groupBy("shard_year", "event_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted("_null_code").alias("null_code"),
        weighted("_null_end").alias("null_end"),
        weighted("_end_before").alias("end_before"),
        weighted("_late").alias("late"),
    )
    out = per_id.groupBy("shard_year").agg(
        F.sum("rows").cast("long").alias("total_rows"),
        F.sum("null_code").cast("long").alias("null_county_code"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("repeated_rows"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("repeated_event_ids"),
        F.sum("null_end").cast("long").alias("null_end_time"),
        F.sum("end_before").cast("long").alias("end_before_begin"),
        F.sum("late").cast("long").alias("late_filed"),
    )
    return out.withColumn(
        "in_scan_range", F.col("shard_year").between(HISTORY_START_YEAR, HISTORY_END_YEAR)
    )


def costliest_storm_events(shards: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` costliest distinct events (exact repeats once, corrections separate).

    Full-row de-duplication of the whole record would shuffle every column.
    Instead, a lower bound on the k-th damage is taken from the distinct
    (event_id, damage) pairs, which are light to shuffle; distinct pairs map
    to distinct rows, so every row of the top k clears that bound. Only the
    rows above it are de-duplicated and ranked.
    """
    ev = event_impact(shards.where(F.col("cz_fips_code").isNotNull()))
    pairs = ev.select("event_id", "damage").distinct()
    bound = pairs.orderBy(F.col("damage").desc()).limit(k).agg(
        F.min("damage").alias("_bound")
    )
    above = ev.join(F.broadcast(bound), F.col("damage") >= F.col("_bound")).drop("_bound")
    distinct_rows = above.dropDuplicates([c for c in shards.columns])
    order = Window.orderBy(
        F.col("damage").desc(), F.col("event_id").asc(), F.col("damage_property").desc_nulls_last(),
        F.col("cz_fips_code"), F.col("cz_name"), F.col("state"), F.col("event_type"), F.col("event_begin_time"),
    )
    ranked = distinct_rows.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "event_id", "cz_fips_code", "cz_name", "state",
        "event_type", "event_begin_time", F.col("damage").cast("long"),
    )


def conflicting_storm_events(events: DataFrame) -> DataFrame:
    """Event ids delivered in more than one distinct version, with their damage spread.

    Versions are told apart by a 128-bit row fingerprint, so only ids,
    fingerprints and the few compared fields are shuffled.
    """
    place = F.struct("cz_fips_code", "cz_name", "state")
    versions = events.select("event_id", "shard_year", "damage_property", place.alias("_place"),
                             *row_fingerprint(events.columns)).groupBy(
        "event_id", "_fp1", "_fp2").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("shard_year").alias("shard_year"),
        F.first("damage_property").alias("damage_property"),
        F.first("_place").alias("_place"),
    )
    out = versions.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").cast("long").alias("deliveries"),
        F.size(F.collect_set("shard_year")).cast("long").alias("shards"),
        F.min("damage_property").alias("min_damage_property"),
        F.max("damage_property").alias("max_damage_property"),
        F.size(F.collect_set("_place")).alias("_places"),
    )
    return out.where(F.col("versions") >= 2).select(
        "event_id", "versions", "deliveries", "shards", "min_damage_property",
        "max_damage_property", (F.col("_places") == 1).alias("same_county"),
    )


def county_identity_audit(shards: DataFrame) -> DataFrame:
    """County names spelled several ways, and codes shared by several counties, per state."""
    ev = shards.where(F.col("cz_fips_code").isNotNull()).select(
        "state", "cz_name", "cz_fips_code", fold("cz_name").alias("norm_name")
    )
    per_spelling = ev.groupBy("state", "norm_name", "cz_name", "cz_fips_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_name = per_spelling.groupBy("state", "norm_name").agg(
        F.size(F.collect_set("cz_name")).cast("long").alias("spellings"),
        F.size(F.collect_set("cz_fips_code")).cast("long").alias("codes"),
        F.sum("n").cast("long").alias("events"),
    )
    name_codes = per_spelling.select("state", "norm_name", "cz_fips_code").distinct()
    other = name_codes.alias("a").join(
        name_codes.alias("b"),
        (F.col("a.state") == F.col("b.state"))
        & (F.col("a.cz_fips_code") == F.col("b.cz_fips_code"))
        & (F.col("a.norm_name") != F.col("b.norm_name")),
    ).select(F.col("a.state").alias("state"), F.col("a.norm_name").alias("norm_name"),
             F.col("b.norm_name").alias("other"))
    shared = other.groupBy("state", "norm_name").agg(
        F.count_distinct("other").alias("shared_code_names")
    )
    out = per_name.join(shared, ["state", "norm_name"], "left").withColumn(
        "shared_code_names", F.coalesce("shared_code_names", F.lit(0)).cast("long")
    )
    return out.where(
        (F.col("spellings") > 1) | (F.col("codes") > 1) | (F.col("shared_code_names") > 0)
    ).select("state", "norm_name", "spellings", "codes", "shared_code_names", "events")


def approx_damage_quantiles_by_type(shards: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of per-event damage per hazard (bounded rank error).

    ``percentile_approx`` keeps a mergeable quantile sketch per hazard, so
    the hot hazards never gather their rows in one place; with accuracy
    10,000 the rank error stays near 1/10,000 of the rows.
    """
    ev = event_impact(shards.where(F.col("cz_fips_code").isNotNull())).select(
        hazard_name().alias("hazard"), "damage"
    )
    q = F.percentile_approx("damage", [0.5, 0.9, 0.99], accuracy)
    out = ev.groupBy("hazard").agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
    return out.select(
        "hazard", "events",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )





def _months_with_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("cz_fips_code").isNotNull()).select(
        F.col("cz_fips_code").alias("county_fips"), F.col("cz_name").alias("county_name"), "state",
        civil_year_month("event_begin_time").alias("year_month"),
        F.make_date(F.year("event_begin_time"), F.month("event_begin_time"), F.lit(1)).alias("month_start"),
    ).distinct()


def _history_table(spark, store_root: str) -> KeyedTable:
    """The stored history, split by year: a delivery changes no row before its first month."""
    return KeyedTable(spark, f"{store_root}/history_by_year", ["event_year"], parts=128)


def build_history_store(spark, store_root: str, events: DataFrame,
                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Start a history store: raw events split by ``shard_year`` plus the history table."""

    events.write.mode("overwrite").partitionBy("shard_year").parquet(f"{store_root}/events")
    raw = spark.read.parquet(f"{store_root}/events")
    first = historical_risk_master(raw.where(F.col("shard_year").between(HISTORY_START_YEAR, HISTORY_END_YEAR)), as_of)
    return _history_table(spark, store_root).update(first, lambda _, rows: rows, 0)


def append_storm_shard(spark, store_root: str, shard: DataFrame, shard_year: int,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fold one delivered yearly shard into the stored history, replacing any earlier delivery.

    Only the months of a county with rows in the old or the new delivery are
    aggregated again, from the stored raw events. Trend columns look back
    only, so they are computed again from a county's first such month on (late
    rows may fall in earlier years); every other row stays as stored, and years
    before the first changed month keep their files. Applying the same shard
    again yields the same table, and an empty delivery clears its year.

    The affected months are stored before any event is replaced, under the
    number of the history version they lead to. A run that stopped part-way
    never finished that version, so the next run finds its months there and
    computes them again too.
    """
    from galecast.sources.tables import AppendLog

    events_dir = f"{store_root}/events"
    table = _history_table(spark, store_root)
    shard = shard.where(F.col("shard_year") == shard_year)
    raw = spark.read.schema(shard.schema).parquet(events_dir)
    old_rows = raw.where(F.col("shard_year") == shard_year)
    version = table.current_version() + 1
    pending = AppendLog(spark, f"{store_root}/affected/v={version:08d}")
    pending.append(_months_with_events(old_rows).unionByName(_months_with_events(shard)).distinct())
    affected = pending.read().distinct()
    shard.drop("shard_year").write.mode("overwrite").parquet(f"{events_dir}/shard_year={shard_year}")

    start = affected.agg(F.min("month_start").alias("day"), F.min("year_month").alias("year_month")).first()
    raw = spark.read.schema(shard.schema).parquet(events_dir).where(
        F.col("shard_year").between(HISTORY_START_YEAR, HISTORY_END_YEAR)
        & (F.col("event_begin_time") >= F.lit(start["day"]).cast("date")))
    months = affected.select(F.col("county_fips").alias("cz_fips_code"), F.col("county_name").alias("cz_name"),
                             "state", "year_month")
    fresh = monthly_aggregates(raw.withColumn("year_month", civil_year_month("event_begin_time")).join(
        months, months.columns, "left_semi"))

    history = table.read()
    counties = affected.groupBy(*KEY).agg(F.min("year_month").alias("_first"))
    # Earlier months only feed the trend columns of later ones.
    earlier = history.join(counties, KEY).where(F.col("year_month") < F.col("_first")).select(
        *HISTORY_KEY, "total_damage")

    def merge(stored: DataFrame, _) -> DataFrame:
        marked = stored.join(counties, KEY, "left")
        later = F.coalesce(F.col("year_month") >= F.col("_first"), F.lit(False))
        other_months = marked.where(later).join(affected, [*KEY, "year_month"], "left_anti")
        monthly = fresh.unionByName(other_months.select(*fresh.columns)).unionByName(earlier, allowMissingColumns=True)
        changed = add_trend_columns(monthly, as_of).where(F.col("event_count").isNotNull())
        return marked.where(~later).select(*stored.columns).unionByName(changed.select(*stored.columns))

    years = history.where(F.col("year_month") >= F.lit(start["year_month"])).select("event_year").unionByName(
        affected.select(F.year("month_start").alias("event_year")))
    table.update(years.distinct(), merge, version)
    return table.read()


APPEND_COLUMNS = [
    "county_fips", "county_name", "state", "state_fips_code", "year_month", "event_type",
    "event_count", "total_damage", "rolling_3yr_avg_damage", "previous_year_damage",
    "cumulative_historical_damage",
]


def unusual_hazard_combinations(history: DataFrame) -> DataFrame:
    """Pairs of hazards that share months in a county, against how often they do in the rest of its state.

    A county's months are its months with events. ``ratio`` above 1 means that
    the pair strikes together more often here than elsewhere in the state.
    """
    by_month = history.groupBy(*KEY, "year_month").agg(F.array_sort(F.collect_set(fold("event_type"))).alias("_hazards"))
    months = by_month.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_months"))
    months = months.withColumn("_peer_months", F.sum("_months").over(Window.partitionBy("state")) - F.col("_months"))
    pairs = by_month.withColumn("hazard_a", F.explode("_hazards")).withColumn("hazard_b", F.explode("_hazards")).where(
        "hazard_a < hazard_b")
    pairs = pairs.groupBy(*KEY, "hazard_a", "hazard_b").agg(F.count(F.lit(1)).alias("months_together"))
    in_state = F.sum("months_together").over(Window.partitionBy("state", "hazard_a", "hazard_b"))
    out = pairs.withColumn("_peers_together", in_state - F.col("months_together")).join(months, KEY)
    return out.select(
        *KEY, "hazard_a", "hazard_b", "months_together",
        (F.col("months_together") / F.col("_months")).alias("county_share"),
        F.try_divide("_peers_together", "_peer_months").alias("peer_share"),
    ).withColumn("ratio", F.try_divide("county_share", "peer_share"))
