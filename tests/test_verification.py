"""Escalations, event corrections and report links on rows made up for the tests."""

from datetime import datetime, timedelta, timezone

from galecast.operators import history, verification
from galecast.sources import schemas
from galecast.sources.tables import VersionedTable, write_apart
from galecast.streaming import reports as streams

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _hail(spark, folder, name, hours, county="ASH", size=250):
    rows = [(START + timedelta(hours=h), "0000", size, "X", county, "OHIO", None, None, None, None) for h in hours]
    spark.createDataFrame(rows, schemas.HAIL_REPORTS).coalesce(1).write.parquet(f"{folder}/{name}")


def _escalations(spark, tmp_path, deliveries):
    folders = {n: tmp_path / n for n in ("hail", "tornado", "wind")}
    for folder in folders.values():
        folder.mkdir(parents=True)
    for i, hours in enumerate(deliveries):
        _hail(spark, tmp_path / "staged", f"{i}", hours)
        file = next((tmp_path / "staged" / f"{i}").glob("*.parquet"))
        (folders["hail"] / f"{i}.parquet").write_bytes(file.read_bytes())
        # Every delivery is read by a newly started stream.
        out = streams.stream_alert_escalations(
            streams.report_stream(spark, *map(str, folders.values())), str(tmp_path / "t"), str(tmp_path / "c"))
    return {r.priority: ((r.escalated_at.astimezone(timezone.utc) - START) // timedelta(hours=1), r.severe_reports,
                         r.first_batch) for r in out.collect()}


def test_escalations_do_not_depend_on_arrival(spark, tmp_path):
    hours = [0, 721, 800, 900, 900, 1000, 1000, 3000]
    # 0 and 721 lie a full span apart, so the second report at 800 is the first to make two.
    wanted = {"HIGH": (800, 2), "CRITICAL": (1000, 6)}
    at_once = _escalations(spark, tmp_path / "a", [hours])
    late = _escalations(spark, tmp_path / "b", [[900, 1000, 3000], [721, 900], [0, 800, 1000]])
    assert {k: v[:2] for k, v in at_once.items()} == wanted
    assert {k: v[:2] for k, v in late.items()} == wanted
    assert (late["HIGH"][2], late["CRITICAL"][2]) == (0, 2)


def _event(i, year=2020, county="001", name="ASH", kind="Hail", at=START, damage=None):
    return (i, year, "39", "OHIO", county, name, kind, at.replace(tzinfo=None), None, damage, *[None] * 8)


def test_corrections_and_events_set_aside(spark, tmp_path):
    rows = [_event(1, damage=5), _event(1, name="ash ", kind="HAIL", damage=5), _event(1, damage=9), _event(1, damage=None),
            _event(2, year=2021, damage=1), _event(2, damage=7), _event(3, county=None), _event(4, county=None), _event(4)]
    shards = spark.createDataFrame(rows, schemas.STORM_EVENTS)
    out = {r.event_id: (r.damage_property, r.shard_year, r.versions, r.deliveries)
           for r in history.corrected_storm_events(shards, str(tmp_path)).collect()}
    assert out == {1: (9, 2020, 3, 4), 2: (1, 2021, 2, 2), 4: (None, 2020, 1, 2)}
    aside = VersionedTable(spark, f"{tmp_path}/without_county").read().collect()
    assert [(r.event_id, r.deliveries) for r in aside] == [(3, 1)]


def test_event_tables_without_ids_or_rows(spark, tmp_path):
    def tables(rows):
        shards = spark.createDataFrame(rows, schemas.STORM_EVENTS)
        clean = history.corrected_storm_events(shards, str(tmp_path))
        aside = VersionedTable(spark, f"{tmp_path}/without_county").read()
        assert clean.columns == aside.columns == [*schemas.STORM_EVENTS.names, "versions", "deliveries"]
        return [sorted((r.event_id, r.versions, r.deliveries) for r in t.collect()) for t in (clean, aside)]

    # Events without an id count as one; each run replaces both tables.
    assert tables([_event(None), _event(None), _event(None, damage=3)]) == [[(None, 2, 3)], []]
    assert tables([_event(1, county=None), _event(1, county=None)]) == [[], [(1, 0, 2)]]
    assert tables([]) == [[], []]


def test_rows_written_apart_in_one_pass(spark, tmp_path):
    tables = {name: VersionedTable(spark, f"{tmp_path}/{name}") for name in ("even", "odd")}
    # A version that was never finished is neither read nor written to.
    (tmp_path / "odd" / "v=00000000").mkdir(parents=True)
    rows = spark.range(0, 1000, 1, 4).selectExpr("id", "if(id % 2 = 0, 'even', 'odd') AS place")
    write_apart(rows, "place", tables)
    assert [sorted(r.id for r in t.read().collect()) for t in tables.values()] == [[*range(0, 1000, 2)], [*range(1, 1000, 2)]]
    assert tables["odd"].versions() == [1]
    # One file of each table for each task, and nothing left besides the tables.
    assert [len([*tmp_path.glob(f"{name}/v=*/*.parquet")]) for name in tables] == [4, 4]
    assert sorted(p.name for p in tmp_path.iterdir()) == ["even", "odd"]


def test_links_at_the_edges(spark):
    hour = timedelta(hours=1)
    shards = spark.createDataFrame(
        [_event(7, at=START + 2 * hour), _event(5, at=START - 2 * hour), _event(9, at=START + 50 * hour)],
        schemas.STORM_EVENTS)
    reports = spark.createDataFrame(
        [("HAIL", START, "tie", " ash", "Ohio"), ("HAIL", START + 26 * hour, "last hour", "ASH", "OHIO"),
         ("HAIL", START - 27 * hour, "too early", "ASH", "OHIO"), ("WIND", START, "other hazard", "ASH", "OHIO"),
         ("HAIL", START, "no county", None, "OHIO")],
        "report_type string, timestamp timestamp, location string, county string, state string")
    out = {r.location: (r.event_id, r.gap_minutes) for r in verification.report_event_links(reports, shards).collect()}
    assert out == {"tie": (5, 120), "last hour": (7, 1440), "too early": (None, None), "other hazard": (None, None),
                   "no county": (None, None)}
