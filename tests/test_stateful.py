"""Streams fed in arrival-ordered pieces, restarts, shard re-delivery and the nightly resume."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from galecast.operators import history, replies, reports
from galecast.plans import jobs
from galecast.plans.nightly import nightly_risk_refresh
from galecast.sources.readers import Tables
from galecast.sources.tables import KeyedTable, VersionedTable
from galecast.streaming import reports as streams
from tests.conftest import rows_of


def _pieces(spark, df, folder, n):
    """Write ``df`` as ``n`` files in stored order, one write each, so they arrive in order."""
    indexed = df.withColumn("_i", F.monotonically_increasing_id()).cache()
    bounds = indexed.select(F.percentile_approx("_i", [i / n for i in range(1, n)], 10000)).first()[0]
    edges = [None] + list(bounds) + [None]
    for p in range(n):
        part = indexed
        if edges[p] is not None:
            part = part.where(F.col("_i") > edges[p])
        if edges[p + 1] is not None:
            part = part.where(F.col("_i") <= edges[p + 1])
        part.drop("_i").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"piece={p:03d}"))
    return [os.path.join(folder, f"piece={p:03d}") for p in range(n)]


@pytest.fixture(scope="module")
def feed_dirs(spark, root):
    t = Tables(spark, root)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = {}
    for name, df in (("hail", t.hail()), ("tornado", t.tornado()), ("wind", t.wind())):
        staged = os.path.join(base, "staged", name)
        live = os.path.join(base, "live", name)
        os.makedirs(live)
        out[name] = (_pieces(spark, df, staged, 4), live)
    return out


def _deliver(spark, feed_dirs, upto):
    """Copy pieces 0..upto-1 of each feed into its live folder (each piece once)."""
    for pieces, live in feed_dirs.values():
        for i, src in enumerate(pieces[:upto]):
            dst = os.path.join(live, f"part-{i:03d}.parquet")
            if not os.path.exists(dst):
                files = [f for f in os.listdir(src) if f.endswith(".parquet")]
                with open(os.path.join(src, files[0]), "rb") as a, open(dst, "wb") as b:
                    b.write(a.read())


def test_streams_equal_batch_after_restarts(spark, root, feed_dirs):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batch = reports.load_report_feeds(*(getattr(Tables(spark, root), n)() for n in ("hail", "tornado", "wind")))
    results = {}
    for step in (2, 4):  # run on half the input, stop, deliver the rest, restart
        _deliver(spark, feed_dirs, step)
        s = lambda: streams.report_stream(spark, *(feed_dirs[n][1] for n in ("hail", "tornado", "wind")),
                                          max_files_per_trigger=1)
        results["std"] = streams.stream_standardized_reports(s(), f"{work}/std", f"{work}/std-ck")
        results["act"] = streams.stream_county_activity_upsert(s(), f"{work}/act", f"{work}/act-ck")
        results["grid"] = streams.stream_daily_grid_density(s(), f"{work}/grid", f"{work}/grid-ck")
        results["d30"] = streams.stream_county_activity_30d(s(), f"{work}/d30", f"{work}/d30-ck")
        results["chains"] = streams.stream_storm_system_sessions(s(), f"{work}/ch", f"{work}/ch-ck")
    cols = results["std"].columns
    assert rows_of(results["std"], cols) == rows_of(batch.select(*cols), cols)
    chains = reports.storm_system_chains(batch).drop("report_types")
    assert rows_of(results["chains"]) == rows_of(chains.select(*results["chains"].columns))
    act = batch.groupBy("county", "state").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("severity_category") == "SEVERE").alias("severe"),
        F.count_distinct("report_type").alias("report_types"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_report_time"))
    assert rows_of(results["act"]) == rows_of(act.select(*results["act"].columns))
    master = reports.event_reports_master(batch)
    grid = master.groupBy("state", "report_date", reports.cell("latitude").alias("cell_lat"),
                          reports.cell("longitude").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("severity_category") == "SEVERE").alias("severe"))
    assert rows_of(results["grid"]) == rows_of(grid.select(*results["grid"].columns))
    days = batch.select("county", "state", "report_date", "severity_category").withColumn(
        "window_end", F.explode(F.sequence(F.col("report_date"), F.date_add("report_date", 29))))
    d30 = days.groupBy("county", "state", "window_end").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("severity_category") == "SEVERE").alias("severe"))
    assert rows_of(results["d30"]) == rows_of(d30.select(*results["d30"].columns))


def test_append_shard_equals_full_rebuild_and_is_idempotent(spark, root):
    t = Tables(spark, root)
    events = t.storm_events()
    full = history.historical_risk_master(t.storm_shards())
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    history.build_history_store(spark, store, events.where(F.col("shard_year") != 2025))
    once = history.append_storm_shard(spark, store, events.where(F.col("shard_year") == 2025), 2025)
    twice = history.append_storm_shard(spark, store, events.where(F.col("shard_year") == 2025), 2025)
    cols = full.columns
    assert rows_of(once, cols) == rows_of(full, cols)
    assert rows_of(twice, cols) == rows_of(full, cols)


def test_append_shard_changes_only_the_years_from_its_first_month_on(spark, root):
    events = Tables(spark, root).storm_events().where(F.col("shard_year") >= 2021)
    others = events.where(F.col("shard_year") != 2025)
    year = events.where((F.col("shard_year") == 2025) & (F.year("event_begin_time") == 2025))
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    before = history.build_history_store(spark, store, others).inputFiles()
    after = history.append_storm_shard(spark, store, year, 2025).inputFiles()
    assert len(set(before) & set(after)) >= 3
    # Made up: one event of the delivery began in 2022 and was never told before.
    late = year.where(F.col("cz_fips_code").isNotNull()).orderBy("event_id").limit(1).withColumn(
        "event_begin_time", F.lit("2022-03-05 10:00:00").cast(year.schema["event_begin_time"].dataType)).withColumn(
        "damage_property", F.lit(7_000_000).cast(year.schema["damage_property"].dataType))
    delivery = year.unionByName(late)
    got = history.append_storm_shard(spark, store, delivery, 2025)
    full = history.historical_risk_master(others.unionByName(delivery))
    assert rows_of(got, full.columns) == rows_of(full)


class Stopped(Exception):
    """Stands for a job that is ended between two of its writes."""


def _stop(*_):
    raise Stopped


def test_append_shard_finishes_a_stopped_delivery(spark, root, monkeypatch):
    events = Tables(spark, root).storm_events().where(F.col("shard_year") >= 2023)
    year = events.where(F.col("shard_year") == 2025)
    gone = year.select("cz_fips_code", "cz_name", "state").orderBy("cz_fips_code", "cz_name", "state").limit(1)
    fewer = year.join(gone, ["cz_fips_code", "cz_name", "state"], "left_anti").select(*year.columns)
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    history.build_history_store(spark, store, events)
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "write", _stop)
        with pytest.raises(Stopped):
            history.append_storm_shard(spark, store, fewer, 2025)
    others = events.where(F.col("shard_year") != 2025)
    for delivery in (fewer, year.limit(0)):
        got = history.append_storm_shard(spark, store, delivery, 2025)
        assert rows_of(got) == rows_of(history.historical_risk_master(others.unionByName(delivery)).select(*got.columns))


def test_replies_of_a_stopped_batch_reach_the_table(spark, root, monkeypatch):
    stored = Tables(spark, root).model_replies()
    parts = [stored.where(F.pmod(F.xxhash64("reply_id"), F.lit(3)) == i) for i in range(3)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/latest"
    replies.upsert_latest_outputs(spark, folder, parts[0])
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "write", _stop)
        with pytest.raises(Stopped):
            replies.upsert_latest_outputs(spark, folder, parts[1])
    replies.upsert_latest_outputs(spark, folder, parts[1])
    got = replies.upsert_latest_outputs(spark, folder, parts[2])
    once = replies.latest_model_outputs(replies.reply_texts(stored.dropDuplicates(["reply_id"])))
    assert rows_of(got) == rows_of(once.select(*got.columns))


def test_nightly_refresh_follows_its_input(spark, tmp_path):
    from galecast.sources.tables import content_mark

    table = str(tmp_path / "table")
    spark.range(3).write.parquet(table)
    before = content_mark(spark, [table])
    assert content_mark(spark, [table]) == before
    spark.range(1).write.mode("append").parquet(table)
    assert content_mark(spark, [table]) != before


def test_nightly_refresh_resumes(spark, root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/nightly"
    first = nightly_risk_refresh(spark, root, out)
    again = nightly_risk_refresh(spark, root, out)
    assert rows_of(first) == rows_of(again)
    expect = jobs.rules_prediction_synthesis(spark, root).select(*first.columns)
    assert rows_of(first) == rows_of(expect)


def test_sample_counties_is_nested(spark, root):
    small = {tuple(r) for r in jobs.sample_counties(spark, root, 0.3).select("county_fips", "county_name", "state").collect()}
    large = {tuple(r) for r in jobs.sample_counties(spark, root, 0.6).select("county_fips", "county_name", "state").collect()}
    assert small <= large
    assert jobs.sample_counties(spark, root, 1.0).count() == jobs.enriched_location_master(spark, root).count()


def test_windowed_streams_count_reports_that_come_months_late(spark, root, tmp_path):
    """One feed is delivered after the others, with a restart in between."""
    from pyspark.sql import functions as F

    from galecast.functions.columns import cell, utc_date
    from galecast.operators.reports import load_report_feeds
    from galecast.streaming import reports as streams

    names = ["hail", "tornado", "wind"]
    feeds = {n: spark.read.parquet(f"{root}/{n}_reports.parquet") for n in names}
    severe = F.count_if(F.col("severity_category") == "SEVERE").alias("severe")
    batch = load_report_feeds(*feeds.values())
    days = batch.groupBy("state", utc_date("timestamp").alias("report_date"), cell("latitude").alias("cell_lat"),
                         cell("longitude").alias("cell_lon")).agg(F.count(F.lit(1)).alias("reports"), severe)
    months = batch.groupBy(F.window("timestamp", "30 days", "1 day"), "county", "state").agg(
        F.count(F.lit(1)).alias("reports"), severe).select(
        "county", "state", F.date_sub(utc_date("window.end"), 1).alias("window_end"), "reports", "severe")
    folders = {n: str(tmp_path / n) for n in names}
    for late in (False, True):
        for n in names:
            if (n == "hail") == late:
                feeds[n].write.mode("append").parquet(folders[n])
            elif not late:
                feeds[n].limit(0).write.parquet(folders[n])
        got = {job: job(streams.report_stream(spark, *folders.values()), str(tmp_path / name), str(tmp_path / f"{name}-c"))
               for name, job in (("days", streams.stream_daily_grid_density), ("months", streams.stream_county_activity_30d))}
    for job, wanted in ((streams.stream_daily_grid_density, days), (streams.stream_county_activity_30d, months)):
        assert sorted(map(str, got[job].select(wanted.columns).collect())) == sorted(map(str, wanted.collect()))


def test_replies_must_be_one_json_value(spark):
    """The reply texts are made up for this test."""
    from galecast.operators.replies import classification_fields

    texts = {'{"risk_score": 72}': 72, '{"risk_score": 7e1}': 70, ' {"risk_score": 5} ': 5, '{"risk_score": 7.5}': None,
             '{"risk_score": 72} trailing words': None, '{"risk_score": 72} {"a": 1}': None, '{"risk_score": 72}]': None,
             '{"risk_score": "72"}': None, '{"risk_score": 72}, 1': None, '{"risk_score": 7': None, "": None}
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    got = table.select("text", classification_fields()["risk_score"].alias("score")).collect()
    assert {r["text"]: r["score"] for r in got} == texts


def test_updates_keep_the_files_of_untouched_parts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], parts=8)
    assert table.read() is None

    def add(previous, changes):
        both = changes if previous is None else previous.unionByName(changes)
        return both.groupBy("k").agg(F.sum("n").alias("n"))

    def change(*rows):
        return spark.createDataFrame(rows, "k string, n long")

    table.update(change(*[(str(i), 1) for i in range(50)], (None, 1)), add)
    before = set(table.read().inputFiles())
    replaced = table.update(change(("7", 5), (None, 1)), add)
    after = set(table.read().inputFiles())
    assert 6 <= len(before & after) < 8 and replaced.count() < 51
    want = {**{str(i): 1 for i in range(50)}, "7": 6, None: 2}
    assert {r["k"]: r["n"] for r in table.read().collect()} == want
    # A replayed version starts from the one before it.
    table.update(change(("7", 5), (None, 1)), add, version=1)
    assert {r["k"]: r["n"] for r in table.read().collect()} == want
    table.update(table.read(), lambda previous, _: previous.limit(0))
    assert table.read().count() == 0 and table.read().columns == ["k", "n"]
