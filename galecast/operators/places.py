"""Reports by where they happened: counties found for misspelt reports, and storms followed across borders."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.functions.columns import MICROS_PER_HOUR, fold
from galecast.functions.links import smallest_linked
from galecast.functions.positions import cube, has_position, miles_between, position
from galecast.session import ensure_checkpoint_dir


def report_county_repair(reports: DataFrame, history: DataFrame, miles: float = 50.0) -> DataFrame:
    """Every report with the known county it belongs to, and how that was found.

    ``found_by`` is MATCH where county and state, folded, are in the history;
    NAME where the state is unknown and only one county has the name; POSITION
    where the nearest matched report within ``miles`` that agrees with all that
    is known of the report gives the county; else NONE. Equal distances go to
    the smaller county, then state.

    Names are looked up once per spelling and positions once per place, so
    repeated reports add no work to either search.
    """
    known = history.select(fold("county_name").alias("_county"), fold("state").alias("_state")).distinct()
    names = known.groupBy("_county").agg(F.count(F.lit(1)).alias("_homes"), F.min("_state").alias("_home"))
    states = known.select("_state").distinct().withColumn("_in", F.col("_state"))
    spelt = reports.select("county", "state").distinct().withColumns({"_county": fold("county"), "_state": fold("state")})
    spelt = spelt.join(known.withColumn("_match", F.lit(True)), ["_county", "_state"], "left").join(
        names, "_county", "left").join(states, "_state", "left")
    only_home = F.col("_in").isNull() & (F.col("_homes") == 1)
    spelt = spelt.select(
        F.col("county").alias("_c"), F.col("state").alias("_s"),
        F.when(F.col("_match"), "MATCH").when(only_home, "NAME").alias("_by"),
        F.when(F.col("_homes").isNotNull(), F.col("_county")).alias("_name"),
        F.when(F.col("_match"), F.col("_state")).when(only_home, F.col("_home")).otherwise(F.col("_in")).alias("_in"))
    named = reports.join(spelt, F.col("county").eqNullSafe(F.col("_c")) & F.col("state").eqNullSafe(F.col("_s")), "left")

    here = named.where(has_position())
    # Cubes a little wider than the reach, since distances are rounded.
    side = miles + 0.01
    seen = here.where(F.col("_by") == "MATCH").select(
        F.col("_name").alias("_near_name"), F.col("_in").alias("_near_in"), position().alias("_there")).distinct()
    seen = seen.withColumn("_cube", cube(F.col("_there"), side))
    # A known name in a known state that doesn't have it agrees with no report.
    asked = here.where(F.col("_by").isNull() & (F.col("_name").isNull() | F.col("_in").isNull())).select(
        "_name", "_in", "latitude", "longitude").distinct().withColumn("_here", position())
    around = F.array(*[cube(F.col("_here"), side, shift) for shift in product((-1, 0, 1), repeat=3)])
    agrees = (F.coalesce(F.col("_name") == F.col("_near_name"), F.lit(True))
              & F.coalesce(F.col("_in") == F.col("_near_in"), F.lit(True)))
    nearest = asked.withColumn("_cube", F.explode(around)).join(seen, "_cube").where(agrees).withColumn(
        "_miles", miles_between(F.col("_here"), F.col("_there"))).where(F.col("_miles") <= miles)
    nearest = nearest.groupBy("_name", "_in", "latitude", "longitude").agg(
        F.min(F.struct("_miles", "_near_name", "_near_in")).alias("_nearest")).withColumnsRenamed(
        {c: f"_asked_{c}" for c in ("_name", "_in", "latitude", "longitude")})
    same = F.col("_by").isNull()
    for c in ("_name", "_in", "latitude", "longitude"):
        same &= F.col(c).eqNullSafe(F.col(f"_asked_{c}"))
    by = F.col("_by")
    return named.join(nearest, same, "left").select(
        "report_type", "timestamp", "location", "county", "state",
        F.when(by.isNotNull(), F.col("_name")).otherwise(F.col("_nearest._near_name")).alias("found_county"),
        F.when(by.isNotNull(), F.col("_in")).otherwise(F.col("_nearest._near_in")).alias("found_state"),
        F.coalesce(by, F.when(F.col("_nearest").isNotNull(), "POSITION"), F.lit("NONE")).alias("found_by"))


def storm_clusters(reports: DataFrame, hours: int = 6, miles: float = 50.0) -> DataFrame:
    """Storms: reports tied by chains of links of at most ``hours`` and ``miles``, across states and days.

    Reports without a position are left out. Reports are first put into cells
    so small that all reports of one cell are linked, so a dense storm costs
    its cells, not its pairs of reports. Two near cells are linked if any two of
    their distinct places and times are; the search stops at the first such pair.
    """
    ensure_checkpoint_dir(reports.sparkSession)
    span, side = hours * MICROS_PER_HOUR, miles / 1.8
    at = reports.where(has_position()).withColumns({"_at": F.unix_micros("timestamp"), "_place": position()})
    cells = at.withColumn("_cell", F.struct(
        F.floor(F.col("_at") / F.lit(span)).alias("t"), cube(F.col("_place"), side).alias("c"))).groupBy("_cell").agg(
        F.collect_set(F.struct("_at", "_place")).alias("_points"), F.min("timestamp").alias("_start"),
        F.max("timestamp").alias("_end"), F.count(F.lit(1)).alias("_reports"),
        F.count_if(F.col("severity_category") == "SEVERE").alias("_severe"),
        F.collect_set("report_type").alias("_types"), F.collect_set("state").alias("_states"),
        *[f(c).alias(f"_{f.__name__}_{c}") for c in ("latitude", "longitude") for f in (F.min, F.max)]).checkpoint()

    # Half of the surrounding cells, so that each pair of cells meets once.
    steps = [s for s in product((0, 1), *[range(-2, 3)] * 3) if s > (0, 0, 0, 0)]
    step = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for v, c in zip(s, "txyz")]) for s in steps]))
    keys = cells.select("_cell")
    pairs = keys.select(F.col("_cell").alias("a"), step.alias("_step")).select("a", F.struct(
        (F.col("a.t") + F.col("_step.t")).alias("t"),
        F.struct(*[(F.col(f"a.c.{c}") + F.col(f"_step.{c}")).alias(c) for c in "xyz"]).alias("c")).alias("b")).join(
        keys.select(F.col("_cell").alias("b")), "b")
    points = cells.select("_cell", "_points")
    tested = pairs.join(points.select(F.col("_cell").alias("a"), F.col("_points").alias("_p")), "a").join(
        points.select(F.col("_cell").alias("b"), F.col("_points").alias("_q")), "b")

    def linked(p, q):
        return (F.abs(p["_at"] - q["_at"]) <= span) & (miles_between(p["_place"], q["_place"]) <= miles)

    links = tested.where(F.exists("_p", lambda p: F.exists("_q", lambda q: linked(p, q)))).select("a", "b")
    storms = cells.drop("_points").join(smallest_linked(links).withColumnRenamed("node", "_cell"), "_cell", "left")

    def distinct(sets):
        return F.array_distinct(F.flatten(F.collect_set(sets)))

    return storms.groupBy(F.coalesce("root", "_cell").alias("_storm")).agg(
        F.min("_start").alias("storm_start"), F.max("_end").alias("storm_end"), F.sum("_reports").alias("reports"),
        F.sum("_severe").alias("severe"), F.array_join(F.array_sort(distinct("_types")), ", ").alias("report_types"),
        F.size(distinct("_states")).cast("long").alias("states"),
        *[f(f"_{f.__name__}_{c}").alias(f"{f.__name__}_{c}") for c in ("latitude", "longitude") for f in (F.min, F.max)],
    ).drop("_storm")
