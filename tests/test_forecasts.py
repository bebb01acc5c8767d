"""The heavy-loss forecast against years it hasn't seen."""

from pyspark.sql import functions as F

from galecast.operators.forecasts import heavy_loss_forecast
from galecast.plans import jobs
from tests.conftest import data_root, rows_of

KEY = ["county_fips", "county_name", "state"]


def _ranking(scored):
    """Share of (heavy, other) county pairs in which the heavy one scores higher; equal scores count half."""
    heavy, others = ([s for s, h in scored if h is side] for side in (True, False))
    return sum((a > b) + (a == b) / 2 for a in heavy for b in others) / (len(heavy) * len(others))


def test_forecast_beats_past_damage(spark):
    history = jobs._p(spark, data_root("sf0.1")).history.select(*KEY, "event_year", "total_damage", "event_count").cache()
    for cutoff in (2005, 2020):
        past = history.where(F.col("event_year") < cutoff).groupBy(*KEY).agg(F.sum("total_damage").alias("before"))
        rows = heavy_loss_forecast(history, cutoff).join(past, KEY).collect()
        assert len(rows) == past.count()
        heavy = [r.later_damage > 10_000_000 for r in rows]
        chances = [r.probability for r in rows]
        assert _ranking(list(zip(chances, heavy))) >= _ranking([(r.before, h) for r, h in zip(rows, heavy)])
        assert abs(sum(chances) / len(rows) - sum(heavy) / len(rows)) <= 0.1


def test_later_years_never_change_a_forecast(spark, root):
    history = jobs._p(spark, root).history.select(*KEY, "event_year", "total_damage", "event_count").cache()
    cut = history.where("event_year < 2015")
    assert rows_of(heavy_loss_forecast(history, 2015).drop("later_damage")) == rows_of(
        heavy_loss_forecast(cut, 2015).drop("later_damage"))
    assert heavy_loss_forecast(cut, 2015).where("later_damage <> 0").isEmpty()


def test_forecast_without_a_lesson(spark):
    history = spark.createDataFrame(
        [("001", "ASH", "OHIO", 2019, 5, 1), ("001", "ASH", "OHIO", 2021, 7, 1), ("003", "ELM", "OHIO", 2022, 7, 1)],
        "county_fips string, county_name string, state string, event_year int, total_damage long, event_count long")
    assert rows_of(heavy_loss_forecast(history)) == [("001", "ASH", "OHIO", 0.0, 7)]
    assert heavy_loss_forecast(history.limit(0)).isEmpty()


def test_history_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    schema = "county_fips string, county_name string, state string, event_year int, total_damage long, event_count long"
    rows = [(str(i), "ASH", "OHIO", year, i % 2 * 20_000_000, 1) for i in range(10) for year in range(2000, 2025)]
    history = spark.createDataFrame(rows, schema).mapInPandas(count, schema)
    assert heavy_loss_forecast(history).count() == 10
    assert read.value == len(rows)
