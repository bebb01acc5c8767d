"""Loss costs and storm occurrences against their laws and a plain walk through the events."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from galecast.operators.history import event_impact
from galecast.plans import jobs
from tests.conftest import data_root, norm, rows_of


def test_loss_costs_keep_their_state_total(spark, root):
    out = jobs.county_loss_costs(spark, root).cache()
    for r in out.groupBy("state").agg(F.sum("own_loss").alias("own"), F.sum("expected_loss").alias("expected")).collect():
        assert r.expected == pytest.approx(r.own, rel=1e-9)
    for r in out.collect():
        low, high = sorted((r.own_loss, r.state_loss))
        assert low * (1 - 1e-12) <= r.expected_loss <= high * (1 + 1e-12) and 0 <= r.credibility <= 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_occurrences_match_a_plain_walk(spark, scale):
    folder = data_root(scale)
    by_state = defaultdict(list)
    for r in event_impact(jobs.corrected_storm_events(spark, folder)).where("damage > 0").collect():
        by_state[r.state].append((r.event_begin_time, r.damage, (r.cz_fips_code, r.cz_name)))
    want = []
    for state, events in by_state.items():
        found = []
        for event in sorted(events):
            if not found or event[0] - found[-1][0][0] >= timedelta(hours=72):
                found.append([])
            found[-1].append(event)
        years = defaultdict(list)
        for group in found:
            years[group[0][0].year].append((-sum(e[1] for e in group), group[0][0]))
        for group in found:
            total, start = sum(e[1] for e in group), group[0][0]
            want.append((state, start, group[-1][0], len(group), len({e[2] for e in group}), total,
                         max(e[1] for e in group), sorted(years[start.year]).index((-total, start)) + 1))
    got = rows_of(jobs.storm_loss_occurrences(spark, folder))
    assert got and set(got) == {tuple(map(norm, row)) for row in want} and len(got) == len(want)
