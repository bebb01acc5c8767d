"""Structured Streaming jobs over the report feeds and the model replies.

Sources are folders that receive Parquet files over time. Every query keeps
its progress in a checkpoint folder, so a stopped query restarts where it
left off. Keyed results are kept current by upserting each micro-batch into a
keyed table (``galecast.sources.tables``), which rewrites only the parts that
the batch touches. Its version number is the batch id: a batch replayed after
a crash rewrites its own version instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.functions.columns import cell, utc_date
from galecast.operators.replies import upsert_latest_outputs
from galecast.operators.reports import load_report_feeds, storm_system_chains
from galecast.sources import schemas
from galecast.sources.tables import KeyedTable, VersionedTable


def stream_source(spark: SparkSession, schema, path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over ``path``: a folder receiving files, or one file in a folder.

    For a single file the stream watches its folder but only picks files of
    that name, so later deliveries under the same name pattern are read too.
    """
    import os

    fs, p, _ = _hadoop_path(spark, path)
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return r.option("pathGlobFilter", os.path.basename(path.rstrip("/"))).parquet(
            os.path.dirname(path.rstrip("/")))
    return r.parquet(path)


def _hadoop_path(spark, path):
    from galecast.sources.tables import _fs

    return _fs(spark, path)


def report_stream(spark: SparkSession, hail_dir: str, tornado_dir: str, wind_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The three feeds read as streams and standardised into the report layout."""
    def read(schema, path):
        return stream_source(spark, schema, path, max_files_per_trigger)

    return load_report_feeds(read(schemas.HAIL_REPORTS, hail_dir),
                             read(schemas.TORNADO_REPORTS, tornado_dir),
                             read(schemas.WIND_REPORTS, wind_dir))


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_standardized_reports(stream: DataFrame, output_dir: str, checkpoint: str) -> DataFrame:
    """Append standardised reports to a Parquet table; the file sink commits each batch once."""
    w = stream.writeStream.format("parquet").outputMode("append").option("path", output_dir)
    _run(w, checkpoint)
    return stream.sparkSession.read.parquet(output_dir)


def _upserted(stream: DataFrame, table: KeyedTable, checkpoint: str, count, merge) -> DataFrame:
    """Run ``stream`` into ``table``: each batch is summed up by ``count``, then merged with the stored rows."""
    def handle(batch: DataFrame, batch_id: int):
        # The sums decide which parts are touched and then go into them.
        fresh = count(batch).persist()
        try:
            table.update(fresh, merge, batch_id)
        finally:
            fresh.unpersist()

    _run(stream.writeStream.foreachBatch(handle), checkpoint)
    return table.read()


def stream_county_activity_upsert(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Per-county report totals kept current by upserting every batch's partial totals."""
    spark = stream.sparkSession
    keys = ["county", "state"]

    def count(batch):
        return batch.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("reports"),
            F.count_if(F.col("severity_category") == "SEVERE").alias("severe"),
            F.collect_set("report_type").alias("type_set"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_report_time"),
        )

    def merge(previous, fresh):
        both = fresh if previous is None else previous.unionByName(fresh)
        return both.groupBy(*keys).agg(
            F.sum("reports").cast("long").alias("reports"),
            F.sum("severe").cast("long").alias("severe"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("type_set")))).alias("type_set"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_report_time").alias("last_report_time"),
        )

    out = _upserted(stream, KeyedTable(spark, table_root, keys), checkpoint, count, merge)
    return out.select(*keys, "reports", "severe", F.size("type_set").cast("long").alias("report_types"),
                      "first_seen", "last_report_time")


def _added_counts(keys: list[str]):
    """A merge that adds a batch's counts to the stored ones, so reports may arrive in any order and at any time."""
    def merge(previous, fresh):
        both = fresh if previous is None else previous.unionByName(fresh)
        return both.groupBy(*keys).agg(F.sum("reports").cast("long").alias("reports"),
                                       F.sum("severe").cast("long").alias("severe"))
    return merge


def _report_counts():
    return (F.count(F.lit(1)).alias("reports"),
            F.count_if(F.col("severity_category") == "SEVERE").alias("severe"))


def stream_daily_grid_density(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Report counts per state, UTC day and one-degree cell, updated as reports arrive, however late."""
    spark = stream.sparkSession
    keys = ["state", "report_date", "cell_lat", "cell_lon"]

    def count(batch):
        return batch.groupBy("state", utc_date("timestamp").alias("report_date"), cell("latitude").alias("cell_lat"),
                             cell("longitude").alias("cell_lon")).agg(*_report_counts())

    table = KeyedTable(spark, table_root, ["state", "report_date"])
    return _upserted(stream.where(F.col("timestamp").isNotNull()), table, checkpoint, count, _added_counts(keys)).select(
        *keys, "reports", "severe")


def stream_county_activity_30d(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """30-day report and severe counts per county, sliding by one UTC day, however late reports arrive.

    Each day's counts are added to the 30 windows that hold the day.
    """
    spark = stream.sparkSession
    keys = ["county", "state", "window_end"]

    def count(batch):
        days = batch.groupBy("county", "state", utc_date("timestamp").alias("_day")).agg(*_report_counts())
        return days.withColumn("_later", F.explode(F.sequence(F.lit(0), F.lit(29)))).groupBy(
            "county", "state", F.date_add("_day", F.col("_later")).alias("window_end")).agg(
            F.sum("reports").alias("reports"), F.sum("severe").alias("severe"))

    table = KeyedTable(spark, table_root, ["county", "state"])
    return _upserted(stream.where(F.col("timestamp").isNotNull()), table, checkpoint, count, _added_counts(keys)).select(
        *keys, "reports", "severe")


CHAIN_GAP_MICROS = 7 * 3_600_000_000


def merge_chains(chains: DataFrame) -> DataFrame:
    """Merge chains of one state and day that lie less than seven hours apart.

    Chains are intervals, so merging the stored chains with a batch's new
    chains gives the chains of all reports together; a late report that
    bridges two chains joins them here.
    """
    w = Window.partitionBy("state", "report_date").orderBy("chain_start", "chain_end")
    prev_end = F.max("chain_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("chain_start") - F.unix_micros(prev_end)
    marked = chains.withColumn("_new", F.when(prev_end.isNull() | (gap >= CHAIN_GAP_MICROS), 1).otherwise(0))
    grouped = marked.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("state", "report_date", "_g").agg(
        F.min("chain_start").alias("chain_start"), F.max("chain_end").alias("chain_end"),
        F.sum("reports").cast("long").alias("reports"), F.sum("severe").cast("long").alias("severe"),
    ).drop("_g")


def stream_storm_system_sessions(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Storm-system chains per state and day, kept current as reports arrive.

    Each micro-batch is chained on its own, then merged with the stored
    chains of the table parts it touches. No lateness bound applies: a report arriving weeks late still lands
    in, or bridges, the right chains.
    """
    spark = stream.sparkSession
    cols = ["state", "report_date", "chain_start", "chain_end", "reports", "severe"]

    def merge(previous, fresh):
        return merge_chains(fresh if previous is None else previous.unionByName(fresh)).select(*cols)

    return _upserted(stream.where(F.col("state").isNotNull()), KeyedTable(spark, table_root, ["state", "report_date"]),
                     checkpoint, lambda batch: storm_system_chains(batch).select(*cols), merge)


# Severe reports less than so long before an instant count towards its alert priority.
ALERT_SPAN_MICROS = 721 * 3_600_000_000
ALERT_LEVELS = {"HIGH": 2, "CRITICAL": 5}


def alert_escalations(instants: DataFrame) -> DataFrame:
    """Per county and priority, the first instant at which the severe reports of the span before it reached it.

    ``instants`` holds one row per county and report time with its number of
    severe reports. Each county's time line is cut into stretches of the span,
    and each row also placed on the next one, so a long record is spread out.
    """
    at = F.unix_micros("timestamp")
    own = F.floor(at / F.lit(ALERT_SPAN_MICROS))
    placed = instants.withColumns({"_at": at, "_own": own}).withColumn(
        "_stretch", F.explode(F.array(F.col("_own"), F.col("_own") + 1)))
    w = Window.partitionBy("county", "state", "_stretch").orderBy("_at").rangeBetween(1 - ALERT_SPAN_MICROS, 0)
    counted = placed.withColumn("severe_reports", F.sum("severe").over(w)).where(F.col("_own") == F.col("_stretch"))
    levels = F.array(*[F.struct(F.lit(name).alias("priority"), F.lit(least).alias("least"))
                       for name, least in ALERT_LEVELS.items()])
    reached = counted.withColumn("_level", F.explode(levels)).where(F.col("severe_reports") >= F.col("_level.least"))
    return reached.groupBy("county", "state", F.col("_level.priority").alias("priority")).agg(
        F.min(F.struct("timestamp", "severe_reports")).alias("_first")).select(
        "county", "state", "priority", F.col("_first.timestamp").alias("escalated_at"),
        F.col("_first.severe_reports").alias("severe_reports"))


def stream_alert_escalations(stream: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """When each county's alert priority first rose to HIGH and to CRITICAL, and in which micro-batch that showed.

    Late reports can move an escalation to an earlier instant, never to a
    later one, so times and counts do not depend on the order of arrival.
    """
    spark = stream.sparkSession
    keys = ["county", "state"]
    instants = KeyedTable(spark, f"{table_root}/instants", keys)
    escalations = KeyedTable(spark, f"{table_root}/escalations", keys)

    def added(previous, fresh):
        both = fresh if previous is None else previous.unionByName(fresh)
        return both.groupBy(*keys, "timestamp").agg(F.sum("severe").alias("severe"))

    def first(previous, found):
        # The earliest instant wins; at the same instant the larger, newer count does.
        both = found if previous is None else previous.unionByName(found)
        best = F.min(F.struct("escalated_at", (-F.col("severe_reports")).alias("_less")))
        return both.groupBy(*keys, "priority").agg(
            best.alias("_best"), F.min("first_batch").alias("first_batch")).select(
            *keys, "priority", F.col("_best.escalated_at").alias("escalated_at"),
            (-F.col("_best._less")).alias("severe_reports"), "first_batch")

    def handle(batch: DataFrame, batch_id: int):
        fresh = batch.groupBy(*keys, "timestamp").agg(F.count(F.lit(1)).alias("severe"))
        # Only counties in the parts that this batch touched can have escalated anew.
        merged = instants.update(fresh, added, batch_id)
        escalations.update(alert_escalations(merged).withColumn("first_batch", F.lit(batch_id).cast("long")),
                           first, batch_id)

    severe = stream.where((F.col("severity_category") == "SEVERE") & F.col("county").isNotNull()
                          & F.col("state").isNotNull() & F.col("timestamp").isNotNull())
    _run(severe.writeStream.foreachBatch(handle), checkpoint)
    return escalations.read()


def stream_model_reply_upsert(spark: SparkSession, replies_dir: str, table_root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Model replies consumed as a stream into the keyed latest-output table."""
    stream = stream_source(spark, schemas.MODEL_REPLIES, replies_dir, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int):
        upsert_latest_outputs(spark, table_root, batch, batch_id)

    _run(stream.writeStream.foreachBatch(handle), checkpoint)
    return VersionedTable(spark, f"{table_root}/latest").read()
