"""Text inputs of the model stages: context paragraphs, summaries and prompts.

Everything is string assembly with built-in ``concat``, so a NULL field makes
the whole text NULL and the work stays inside whole-stage code generation.
Rubric texts are parameters; the defaults below are short descriptions of
the scoring rules in this package's own words.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.config import DEFAULT_AS_OF, HISTORY_START_YEAR, KEY
from galecast.functions.columns import as_of_lit, integer_text, one_decimal_text, whole_dollars_text
from galecast.operators.profile import alert_priority

EVALUATION_RUBRIC = (
    "You are a property insurance underwriter. Assess the county's severe-weather territory: "
    "classify the territory by lifetime damage and event frequency, judge loss concentration from the "
    "worst single event, state whether the trajectory is deteriorating, stable or improving, propose a "
    "territory rating factor and a portfolio strategy (insured-value limits, attachment point, appetite), "
    "and close with a risk score from 1 to 100, a recommended limit and a premium adjustment."
)

CLASSIFICATION_RUBRIC = (
    "Classify the county's severe-weather insurance risk. Return JSON with risk_score (integer 1-100), "
    "risk_tier (LOW, MEDIUM, HIGH or EXTREME), confidence_level (0 to 1), primary_hazard and "
    "premium_factor (0.5 to 5.0). Damage of a billion dollars or more is extreme, of 100 million high, "
    "of 10 million medium; 1,000 or more events is an extreme frequency, 500 high, 100 medium."
)

ALERT_RUBRIC = (
    "You decide severe-weather alerts for an insurer. Answer with TRUE or FALSE only. Activity is "
    "abnormal when the 30-day report count clearly exceeds the county's yearly event rate or severe "
    "reports are many; customers are alerted when severe threats meet a history of costly events; risk "
    "is increasing when recent damage is large against earlier damage."
)


def _years(as_of: datetime) -> str:
    return str(as_of.year - HISTORY_START_YEAR)


def risk_context() -> F.Column:
    n = integer_text
    d = whole_dollars_text
    return F.concat(
        F.lit("County: "), F.col("county_name"), F.lit(", "), F.col("state"),
        F.lit(". Historical Profile: "), n("total_historical_events"),
        F.lit(" total events recorded, causing $"), d("total_historical_damage"),
        F.lit(" in damages. Average monthly damage: $"), d("avg_monthly_damage"),
        F.lit(". Worst single event: $"), d("worst_case_event"),
        F.lit(". Event diversity: "), n("event_type_diversity"),
        F.lit(" different hazard types. Recent 5-year trend: "), n("recent_5yr_events"),
        F.lit(" events with $"), d("recent_5yr_damage"),
        F.lit(" in damages. Current status: "), n("current_activity_level"),
        F.lit(" reports in last 30 days, "), n("current_severe_threats"),
        F.lit(" severe threats. Risk classification: "), F.col("preliminary_risk_classification"),
        F.lit(". Volatility: "), F.col("volatility_category"),
        F.lit(". Trend: "), F.col("risk_trend"),
    )


def risk_summary() -> F.Column:
    types = F.array_join(F.array_distinct(F.col("top_damage_event_types.event_type")), ", ")
    return F.concat(
        F.col("preliminary_risk_classification"), F.lit(" risk zone with "),
        F.col("volatility_category"), F.lit(" and "), F.col("risk_trend"),
        F.lit(". Primary threats from "), types,
    )


def risk_narrative_prep(profile: DataFrame) -> DataFrame:
    """Context paragraph and short risk summary per county."""
    return profile.select(
        *KEY, "current_severe_threats",
        risk_context().alias("risk_context"),
        risk_summary().alias("risk_summary"),
        "total_historical_damage", "recent_5yr_damage", "current_activity_level",
        "preliminary_risk_classification",
    )


def assessment_prompts(prep: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                       rubric: str = EVALUATION_RUBRIC) -> DataFrame:
    """Underwriting, monitoring and comparative prompts per county."""
    years, y = _years(as_of), str(as_of.year)
    underwriting = F.concat(
        F.lit(rubric), F.lit(f"\n\nEvaluate this county from {years} years of storm records "
                             f"(1950 to {y}):\n\n"),
        F.col("risk_context"),
    )
    monitoring = F.concat(
        F.lit(f"From {years} years of storm history and the last 30 days of reports: the county has "),
        integer_text("current_activity_level"), F.lit(" reports in the last 30 days and "),
        integer_text("current_severe_threats"), F.lit(" severe threats. Profile: "),
        F.col("risk_summary"),
        F.lit(". Is this recent activity unusual for the county? Explain briefly."),
    )
    comparative = F.concat(
        F.lit(f"Using {years} years of storm history for counties of "), F.col("state"),
        F.lit(": this county's profile is: "), F.col("risk_summary"),
        F.lit(". How does this county differ from other counties in "), F.col("state"), F.lit("?"),
    )
    return prep.select(
        *KEY, "risk_context", "risk_summary", "current_activity_level", "current_severe_threats",
        "preliminary_risk_classification", "total_historical_damage",
        underwriting.alias("underwriting_prompt"),
        monitoring.alias("monitoring_prompt"),
        comparative.alias("comparative_prompt"),
    )


def classification_prompts(profile: DataFrame, rubric: str = CLASSIFICATION_RUBRIC) -> DataFrame:
    """One typed-classification prompt per county."""
    prompt = F.concat(
        F.lit(rubric), F.lit("\n\nCounty data: total historical damage $"),
        whole_dollars_text("total_historical_damage"),
        F.lit("; total historical events "), integer_text("total_historical_events"),
        F.lit("; current activity "), integer_text("current_activity_level"),
        F.lit(" reports in last 30 days; volatility "), F.col("volatility_category"), F.lit("."),
    )
    return profile.select(
        *KEY, "total_historical_damage", "total_historical_events", "current_activity_level",
        "volatility_category", prompt.alias("prompt"),
    )


def alert_conditions(profile: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                     rubric: str = ALERT_RUBRIC) -> DataFrame:
    """Active counties with three yes/no alert prompts and a rule-based priority."""
    active = profile.where(F.col("current_activity_level") > 0)
    ask = F.lit(" Answer TRUE or FALSE.")
    abnormal = F.concat(
        F.lit(rubric), F.lit("\n\nCounty "), F.col("county_name"), F.lit(" has "),
        integer_text("current_activity_level"), F.lit(" reports in the last 30 days, "),
        integer_text("current_severe_threats"), F.lit(" of them severe, against a yearly rate of "),
        one_decimal_text("annual_event_frequency"),
        F.lit(" events. Is this activity abnormal?"), ask,
    )
    customer = F.concat(
        F.lit(rubric), F.lit("\n\nThe county has "), integer_text("current_severe_threats"),
        F.lit(" severe threats now and its worst recorded event caused $"),
        whole_dollars_text("worst_case_event"), F.lit(". Should customers be alerted?"), ask,
    )
    increasing = F.concat(
        F.lit(rubric), F.lit("\n\nDamage in the last five years: $"),
        whole_dollars_text("recent_5yr_damage"), F.lit("; damage before that: $"),
        whole_dollars_text(F.col("total_historical_damage") - F.col("recent_5yr_damage")),
        F.lit(". Is the risk increasing?"), ask,
    )
    return active.select(
        *KEY, "current_activity_level", "current_severe_threats", "annual_event_frequency",
        "worst_case_event", "recent_5yr_damage", "total_historical_damage",
        abnormal.alias("abnormal_activity_prompt"),
        customer.alias("customer_alert_prompt"),
        increasing.alias("increasing_risk_prompt"),
        alert_priority().alias("suggested_priority"),
        as_of_lit(as_of).alias("prompt_creation_timestamp"),
    )


def alert_priority_summary(conditions: DataFrame) -> DataFrame:
    """Active counties per state and priority with report, severe and worst-event totals."""
    return conditions.groupBy("state", "suggested_priority").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("current_activity_level").cast("long").alias("reports"),
        F.sum("current_severe_threats").cast("long").alias("severe"),
        F.max("worst_case_event").alias("max_worst_case"),
    )
