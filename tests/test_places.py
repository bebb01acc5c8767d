"""Storms, repaired counties, precedents and stale answers on small rows made up for the tests."""

import math
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from galecast.functions.links import smallest_linked
from galecast.functions.blocks import bm25_top_k
from galecast.operators import answers, places, precedents
from galecast.plans import jobs
from tests.conftest import data_root, norm, rows_of

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
REPORT = ("report_type string, timestamp timestamp, location string, county string, state string, latitude double, "
          "longitude double, severity_category string")


def _miles(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return round(2 * 3958.8 * math.asin(min(1, math.sqrt(h))), 3)


def _plain_storms(reports, hours=6, miles=50):
    """Every report is compared with every other."""
    left = [r for r in reports if None not in (r.latitude, r.longitude) and math.isfinite(r.latitude + r.longitude)]
    storms = []
    while left:
        storm, new = [], [left.pop()]
        while new:
            one = new.pop()
            storm.append(one)
            near = [r for r in left if abs(r.timestamp - one.timestamp) <= timedelta(hours=hours)
                    and _miles((r.latitude, r.longitude), (one.latitude, one.longitude)) <= miles]
            left = [r for r in left if r not in near]
            new += near
        lat, lon = [r.latitude for r in storm], [r.longitude for r in storm]
        storms.append((min(r.timestamp for r in storm), max(r.timestamp for r in storm), len(storm),
                       sum(r.severity_category == "SEVERE" for r in storm),
                       ", ".join(sorted({r.report_type for r in storm})), len({r.state for r in storm} - {None}),
                       min(lat), max(lat), min(lon), max(lon)))
    return sorted((tuple(map(norm, s)) for s in storms), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_storms_match_a_plain_search(spark, scale):
    reports = jobs.load_report_feeds(spark, data_root(scale))
    assert sorted(rows_of(places.storm_clusters(reports)), key=str) == _plain_storms(reports.collect())


def test_storms_at_the_edges(spark):
    def row(hours, lat, lon, state="OHIO"):
        return ("HAIL", START + timedelta(hours=hours), "X", "ASH", state, lat, lon, "MINOR")

    rows = [row(0, 40.0, 179.9), row(6, 40.0, -179.9, "UTAH"), row(6, 40.0, -179.9, None),  # over the date line
            row(0, 89.9, 0.0), row(1, 89.9, 180.0),  # over the pole
            row(20, 10.0, 10.0), row(26.001, 10.0, 10.0),  # just too late
            row(40, None, 10.0), row(40, float("nan"), 10.0)]
    reports = spark.createDataFrame(rows, REPORT)
    got = rows_of(places.storm_clusters(reports))
    assert sorted(r[2] for r in got) == [1, 1, 2, 3]
    assert sorted(got, key=str) == _plain_storms(reports.collect())
    assert places.storm_clusters(reports.limit(0)).count() == 0


def test_long_chains_reach_their_smallest_value(spark):
    chain = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long"))
    roots = {r.node: r.root for r in smallest_linked(chain).collect()}
    assert roots == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_counties_found_by_name_and_position(spark):
    history = spark.createDataFrame(
        [("ASH", "OHIO"), ("ELM", "OHIO"), ("ELM", "UTAH"), ("OAK ", "UTAH")], "county_name string, state string")

    def row(where, county, state, lat=None, lon=None):
        return ("HAIL", START, where, county, state, lat, lon, "MINOR")

    rows = [row("exact", " ash", "Ohio", 40.0, -80.0), row("elm", "ELM", "OHIO", 40.5, -80.0),
            row("far elm", "ELM", "UTAH", 39.0, -110.0), row("only one oak", "Oak", "UT"),
            row("two elms", "ELM", "OH", 40.0, -80.0), row("nearest", None, None, 40.1, -80.0),
            row("in its state", "AHS", "UTAH", 40.1, -80.0), row("tie", "AHS", "OHIO", 40.25, -80.0),
            row("no such pair", "ASH", "UTAH", 40.0, -80.0), row("nowhere", None, "OHIO")]
    found = places.report_county_repair(spark.createDataFrame(rows, REPORT), history).collect()
    assert {r.location: (r.found_by, r.found_county, r.found_state) for r in found} == {
        "exact": ("MATCH", "ASH", "OHIO"), "elm": ("MATCH", "ELM", "OHIO"), "far elm": ("MATCH", "ELM", "UTAH"),
        "only one oak": ("NAME", "OAK", "UTAH"), "two elms": ("POSITION", "ELM", "OHIO"),
        "nearest": ("POSITION", "ASH", "OHIO"), "in its state": ("NONE", None, None), "tie": ("POSITION", "ASH", "OHIO"),
        "no such pair": ("NONE", None, None), "nowhere": ("NONE", None, None)}


def test_answers_asked_now_are_never_stale(spark, root):
    now = jobs.REFRESH_TIME
    latest = jobs.latest_model_outputs(spark, root)
    p = jobs._p(spark, root)
    fresh = latest.withColumn("requested_at", jobs.F.lit(now))
    out = answers.stale_model_answers(fresh, p.history, p.reports, now).cache()
    assert out.count() > 0 and out.where("stale").isEmpty()
    # A year later the narrative's figures have moved on, whatever the activity.
    old = answers.stale_model_answers(latest, p.history, p.reports, now.replace(year=2026))
    assert old.where("task = 'narrative' AND NOT stale").isEmpty() and not old.isEmpty()
    assert answers.stale_model_answers(latest.limit(0), p.history, p.reports, now).isEmpty()


def test_texts_match_a_plain_search_over_several_blocks(spark):
    words = [[f"w{i % 7}", f"w{i % 3}", f"w{i % 7}", *["long"] * (i % 5)] for i in range(60)]
    asked = {f"q{i}": {f"w{i % 7}": 0.5 + i % 7, "long": 0.25, "unknown": 9.0} for i in range(20)}
    queries = spark.createDataFrame([(q, [*r], [*r.values()]) for q, r in asked.items()],
                                    "query string, terms array<string>, rarities array<double>")
    texts = spark.createDataFrame([*enumerate(words)], "id long, words array<string>")
    found = {(r["query"], r["id"]): r["score"] for r in bm25_top_k(queries, texts, 60, 4.0, 1.2, 0.75, 16).collect()}
    plain = {}
    for q, rarities in asked.items():
        for i, text in enumerate(words):
            score = sum(r * 2.2 * text.count(t) / (text.count(t) + 1.2 * (0.25 + 0.75 * len(text) / 4.0))
                        for t, r in rarities.items())
            if score > 0:
                plain[q, i] = score
    assert found == pytest.approx(plain)


def test_narratives_are_split_into_words_once(spark):
    reports = spark.createDataFrame([("HAIL broke windows", 5, "SEVERE"), ("Nothing alike", 5, "SEVERE")],
                                    "comments string, hours_since_report long, severity_category string")
    kinds = "damage_property long, damage_crops long, deaths_direct long, deaths_indirect long, " \
            "injuries_direct long, injuries_indirect long"
    events = spark.createDataFrame([("Hail fell.", 10, None, 0, 0, 0, 0), ("Hail fell.", 20, 4, 0, 0, 0, 0),
                                    ("Windows broke", 1, 1, 0, 0, 0, 0), ("...", 1, 1, 0, 0, 0, 0)],
                                   f"event_narrative string, {kinds}")
    out = precedents.storm_precedents(reports, events, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all(event_narrative" not in plan
    # Words are weighed once too, before the search.
    assert "explode(array_distinct(words" not in plan
    got = sorted((r["comment"], r["rank"], r["narrative"], r["events"], r["average_damage"]) for r in out.collect())
    assert got == [("HAIL broke windows", 1, "Windows broke", 1, 2.0), ("HAIL broke windows", 2, "Hail fell.", 2, 17.0)]
    # Without events nothing is found.
    assert precedents.storm_precedents(reports, events.limit(0), tempfile.mkdtemp(prefix="run-", dir="/tmp")).isEmpty()
