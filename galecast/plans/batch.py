"""The batch stages chained as lazy DataFrames for one data folder and clock.

``Pipeline`` builds each stage once and reuses it, so a job that needs the
profile and the history summary plans them from the same sub-plans.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from galecast.config import DEFAULT_AS_OF, HISTORY_END_YEAR, HISTORY_START_YEAR, RECENT_HOURS
from galecast.operators import history, profile, reports, rules, text
from galecast.sources.readers import Tables


class Pipeline:
    """Lazy stage DataFrames over the tables under ``root`` at clock ``as_of``."""

    def __init__(self, spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                 first_year: int = HISTORY_START_YEAR, last_year: int = HISTORY_END_YEAR,
                 recent_hours: int = RECENT_HOURS, wind_as_written: bool = False):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.as_of = as_of
        self.first_year = first_year
        self.last_year = last_year
        self.recent_hours = recent_hours
        self.wind_as_written = wind_as_written

    @cached_property
    def shards(self) -> DataFrame:
        return self.tables.storm_shards(self.first_year, self.last_year)

    @cached_property
    def history(self) -> DataFrame:
        return history.historical_risk_master(self.shards, self.as_of)

    @cached_property
    def history_summary(self) -> DataFrame:
        return history.county_history_summary(self.history, self.as_of)

    @cached_property
    def reports(self) -> DataFrame:
        t = self.tables
        return reports.load_report_feeds(t.hail(), t.tornado(), t.wind(), self.wind_as_written)

    @cached_property
    def report_master(self) -> DataFrame:
        return reports.event_reports_master(self.reports, self.as_of)

    @cached_property
    def aged_reports(self) -> DataFrame:
        return reports.with_report_age(self.reports, self.as_of)

    @cached_property
    def profile(self) -> DataFrame:
        return profile.enriched_location_master(
            self.history_summary, self.aged_reports, self.as_of, self.recent_hours)

    @cached_property
    def narrative_prep(self) -> DataFrame:
        return text.risk_narrative_prep(self.profile)

    @cached_property
    def prompts(self) -> DataFrame:
        return text.assessment_prompts(self.narrative_prep, self.as_of)

    @cached_property
    def classification_prompts(self) -> DataFrame:
        return text.classification_prompts(self.profile)

    @cached_property
    def alert_conditions(self) -> DataFrame:
        return text.alert_conditions(self.profile, self.as_of)

    @cached_property
    def rule_classifications(self) -> DataFrame:
        return rules.rule_risk_classifications(self.profile)

    @cached_property
    def rule_alerts(self) -> DataFrame:
        return rules.rule_alert_triggers(self.alert_conditions)
