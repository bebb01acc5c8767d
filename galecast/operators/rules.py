"""Rule-based scoring of the county profile: bands, scores, alerts, territory view.

These rules are the decision tables the model rubrics describe, computed
directly on typed columns so results are repeatable and need no model.
All of them are native column expressions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galecast.config import DEFAULT_AS_OF, KEY
from galecast.functions.columns import as_of_lit, digit_count, whole_dollars_text

BAND_RANK = {"LOW": 0, "MEDIUM": 1, "HIGH": 2, "EXTREME": 3}

# Base risk score by damage band.
BASE_SCORE = {"EXTREME": 85, "HIGH": 65, "MEDIUM": 45, "LOW": 25}

# Premium factor range (low, high) by risk tier.
PREMIUM_RANGE = {"EXTREME": (3.0, 5.0), "HIGH": (2.0, 3.0), "MEDIUM": (1.2, 2.0), "LOW": (0.5, 1.2)}

# Position inside the premium range by volatility.
PREMIUM_POSITION = {"HIGH_VOLATILITY": 0.75, "MODERATE_VOLATILITY": 0.5, "LOW_VOLATILITY": 0.25}


def _band(c, extreme, high, medium, labels=("EXTREME", "HIGH", "MEDIUM", "LOW")):
    x = F.col(c)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x >= extreme, labels[0]).when(x >= high, labels[1])
            .when(x >= medium, labels[2]).otherwise(labels[3]))


def damage_band(c="total_historical_damage"):
    return _band(c, 1e9, 1e8, 1e7)


def frequency_band(c="total_historical_events"):
    return _band(c, 1000, 500, 100)


def activity_band(c="current_activity_level"):
    return _band(c, 20, 10, 1, ("VERY_ACTIVE", "ACTIVE", "QUIET", "DORMANT"))


def risk_bands(profile: DataFrame) -> DataFrame:
    return profile.select(*KEY, damage_band().alias("damage_band"),
                          frequency_band().alias("frequency_band"),
                          activity_band().alias("activity_band"))


def _lookup(c, mapping):
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr


def risk_score():
    events = F.col("total_historical_events")
    activity = F.col("current_activity_level")
    score = (
        _lookup(damage_band(), BASE_SCORE)
        + F.when(events > 1000, 10).otherwise(0)
        + F.when(F.col("volatility_category") == "HIGH_VOLATILITY", 10).otherwise(0)
        + F.when(activity > 10, 5).otherwise(0)
        - F.when(activity == 0, 5).otherwise(0)
    )
    return F.when(score.isNotNull(), F.least(score, F.lit(100))).cast("long")


def risk_tier(score="risk_score"):
    s = F.col(score)
    return F.when(s >= 80, "EXTREME").when(s >= 60, "HIGH").when(s >= 40, "MEDIUM").otherwise("LOW")


def confidence_level():
    gap = F.abs(_lookup(damage_band(), BAND_RANK) - _lookup(frequency_band(), BAND_RANK))
    return F.when(gap == 0, 0.9).when(gap == 1, 0.7).when(gap.isNotNull(), 0.5)


def primary_hazard():
    e = F.col("total_historical_events")
    d = F.col("total_historical_damage")
    vol = F.col("volatility_category")
    return (F.when(e >= 1000, "HAIL")
            .when((e < 100) & (d >= 1e9), "HURRICANE")
            .when((e >= 500) & (vol == "HIGH_VOLATILITY"), "SEVERE_STORM")
            .when(e.between(100, 499) & (vol == "LOW_VOLATILITY"), "FLOOD")
            .otherwise("MIXED_PERILS"))


def premium_factor(tier="risk_tier", volatility="volatility_category"):
    t, v = F.col(tier), F.col(volatility)
    lo = _lookup(t, {k: r[0] for k, r in PREMIUM_RANGE.items()})
    hi = _lookup(t, {k: r[1] for k, r in PREMIUM_RANGE.items()})
    return lo + (hi - lo) * _lookup(v, PREMIUM_POSITION)


def classification_columns(score="risk_score", tier="risk_tier") -> dict:
    """Rule classification columns of a profile row (score and tier are added first)."""
    return {
        "confidence_level": confidence_level(),
        "primary_hazard": primary_hazard(),
        "premium_factor": premium_factor(tier),
    }


def with_classification(profile: DataFrame) -> DataFrame:
    out = profile.withColumn("risk_score", risk_score())
    out = out.withColumn("risk_tier", risk_tier())
    return out.withColumns(classification_columns())


def rule_risk_classifications(profile: DataFrame) -> DataFrame:
    """Risk score, tier, confidence, primary hazard and premium factor per county."""
    return with_classification(profile).select(
        *KEY, "total_historical_damage", "risk_score", "risk_tier", "confidence_level",
        "primary_hazard", "premium_factor")


def is_abnormal_activity(a="current_activity_level", s="current_severe_threats",
                         f="annual_event_frequency"):
    a, s, f = F.col(a), F.col(s), F.col(f)
    return ((digit_count(a) > digit_count(f)) | (s >= 5) | ((a >= 50) & (s >= 1))
            | ((a >= 10) & (a > 3 * f)))


def should_alert_customers(s="current_severe_threats", w="worst_case_event"):
    s, w = F.col(s), F.col(w)
    return (((w >= 1e9) & (s >= 1)) | ((w >= 1e8) & (s >= 3)) | ((w >= 1e7) & (s >= 5)) | (s >= 10))


def has_increasing_risk(r="recent_5yr_damage", total="total_historical_damage"):
    r = F.col(r)
    prior = F.col(total) - r
    return (r >= 1e8) | ((r >= 1e7) & (prior < 1e8))


def alert_context(s="current_severe_threats", a="current_activity_level",
                  f="annual_event_frequency"):
    s, a, f = F.col(s), F.col(a), F.col(f)
    return (F.when(s > 0, F.concat(F.lit("Active severe threats detected: "), s.cast("string")))
            .when(a > 2 * f, F.lit("Activity level significantly above historical average"))
            .otherwise(F.lit("Monitoring for changes")))


def rule_alert_triggers(conditions: DataFrame) -> DataFrame:
    """The three alert flags per active county, with priority and context message."""
    return conditions.select(
        *KEY, "current_activity_level", "current_severe_threats",
        is_abnormal_activity().alias("is_abnormal_activity"),
        should_alert_customers().alias("should_alert_customers"),
        has_increasing_risk().alias("has_increasing_risk"),
        F.col("suggested_priority").alias("alert_priority"),
        alert_context().alias("alert_context"),
    )


TERRITORY_COLUMNS = ["territory_class", "frequency_class", "worst_event_share", "concentration",
                     "trajectory", "rating_factor", "value_limit", "attachment", "appetite"]


def with_territory(profile: DataFrame) -> DataFrame:
    """Adds the territory evaluation columns, computed from the row's own profile fields."""
    T = F.col("total_historical_damage")
    R = F.col("recent_5yr_damage")
    W = F.col("worst_case_event")
    E = F.col("total_historical_events")
    out = profile.withColumns({
        "territory_class": _band("total_historical_damage", 1e9, 1e8, 1e7,
                                 ("EXTREME", "HIGH", "MODERATE", "LOW")),
        "frequency_class": F.when(E >= 1000, "HIGH").when(E >= 500, "MODERATE").otherwise("LOW"),
        "worst_event_share": F.when(T != 0, W / T.cast("double")),
    })
    cls = F.col("territory_class")
    out = out.withColumns({
        "concentration": F.when(W >= 1e9, "CATASTROPHE_MODELLING")
        .when(F.col("worst_event_share") >= 0.5, "HIGH_ATTACHMENT").otherwise("STANDARD"),
        "trajectory": F.when((R > 0.3 * T) | (F.col("risk_trend") == "INCREASING_RISK"), "DETERIORATING")
        .when((T >= 1e9) & (R < 1e8), "IMPROVING").otherwise("STABLE"),
    })
    traj = F.col("trajectory")
    return out.withColumns({
        "rating_factor": F.when(cls == "EXTREME", F.when(traj == "IMPROVING", 1.30).otherwise(1.35))
        .when(cls == "HIGH", 1.225).when(cls == "MODERATE", 1.05).when(cls == "LOW", 0.90),
        "value_limit": F.when(cls == "EXTREME", "CAP_500M").when(cls == "HIGH", "MONITOR_1B")
        .when(cls.isNotNull(), "STANDARD"),
        "attachment": F.when(W > 1e9, "LOW").when(W >= 1e8, "STANDARD").when(W.isNotNull(), "HIGHER_RETENTION"),
        "appetite": F.when(cls == "EXTREME", F.when(traj == "DETERIORATING", "RESTRICT").otherwise("SELECTIVE"))
        .when(cls == "HIGH", "MONITOR").when(cls == "MODERATE", "STANDARD").when(cls == "LOW", "GROWTH"),
    })


def territory_evaluation(profile: DataFrame) -> DataFrame:
    """Territory class, loss concentration, trajectory, rating factor and strategy."""
    return with_territory(profile).select(*KEY, *TERRITORY_COLUMNS)


def rules_prediction_synthesis(profile: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                               narrative: F.Column | None = None) -> DataFrame:
    """The prediction table filled from rule scores and alert flags.

    Every rule reads only the county's own profile row, so the table is one
    projection of the profile: no join, and a county with a missing triple
    part keeps its own scores. Alert flags apply to active counties only and
    are FALSE elsewhere. ``narrative`` is an optional text column expression
    over the same row (default: the rule-written territory report).
    """
    active = F.col("current_activity_level") > 0
    rows = with_territory(with_classification(profile))
    text = narrative if narrative is not None else assessment_text()
    return rows.select(
        *KEY, text.alias("risk_narrative"), "risk_score", "risk_tier", "confidence_level",
        "primary_hazard", "premium_factor",
        F.coalesce(F.when(active, is_abnormal_activity()), F.lit(False)).alias("has_abnormal_activity"),
        F.coalesce(F.when(active, should_alert_customers()), F.lit(False)).alias("customer_alert_needed"),
        "total_historical_damage", "recent_5yr_damage", "current_activity_level",
        as_of_lit(as_of).alias("synthesis_timestamp"),
    )


def assessment_text() -> F.Column:
    """Underwriting report text from the classification and territory columns of a row."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("TERRITORY RISK ASSESSMENT: "), F.col("county_name"), F.lit(", "), F.col("state")),
        F.concat(F.lit("Risk zone: "), F.col("preliminary_risk_classification")),
        F.concat(F.lit("Key factors: "), F.col("territory_class"), F.lit(" territory by damage, "),
                 F.col("frequency_class"), F.lit(" event frequency ("),
                 F.col("total_historical_events").cast("string"), F.lit(" events), worst event $"),
                 whole_dollars_text("worst_case_event"), F.lit(", recent five-year damage $"),
                 whole_dollars_text("recent_5yr_damage"), F.lit(", "), F.col("volatility_category"),
                 F.lit(", "), F.col("risk_trend"), F.lit(".")),
        F.concat(F.lit("Loss concentration: "), F.col("concentration"),
                 F.lit("; trajectory: "), F.col("trajectory"), F.lit(".")),
        F.concat(F.lit("Territory rating factor: "), F.format_string("%.3f", F.col("rating_factor"))),
        F.concat(F.lit("Portfolio strategy: insured-value limit "), F.col("value_limit"),
                 F.lit(", attachment "), F.col("attachment"), F.lit(", appetite "), F.col("appetite"),
                 F.lit(".")),
        F.concat(F.lit("Risk score: "), F.col("risk_score").cast("string"), F.lit(" ("),
                 F.col("risk_tier"), F.lit("); premium factor "),
                 F.format_string("%.2f", F.col("premium_factor")), F.lit(".")),
    )


def rule_territory_commentary(profile: DataFrame) -> DataFrame:
    """Each county's territory report written field by field from the rules alone."""
    rows = with_territory(with_classification(profile))
    total = F.col("total_historical_damage")
    # Whole-number arithmetic rounds the share half up without losing digits.
    share = F.when(total == 0, F.lit(0).cast("long")).otherwise(
        F.expr("(200 * worst_case_event + total_historical_damage) div (2 * total_historical_damage)"))

    def text(template, *values):
        return F.format_string(template, *values)

    def three_decimals(c):
        return F.format_string("%.3f", F.col(c))

    rows = rows.withColumns({
        "zone": F.col("preliminary_risk_classification"),
        "loss_factor": text("Worst event $%d, %d%% of $%d", F.col("worst_case_event"), share, total),
        "frequency_factor": text("%d events, %s", F.col("total_historical_events"), F.col("frequency_class")),
        "trend_factor": text("%s, $%d of $%d recent", F.col("trajectory"), F.col("recent_5yr_damage"), total),
        "rating": three_decimals("rating_factor"),
        "strategy": F.concat_ws(", ", "value_limit", "attachment", "appetite"),
    })
    lines = {"Classification": F.col("zone"), "Loss": F.col("loss_factor"), "Frequency": F.col("frequency_factor"),
             "Trend": F.col("trend_factor"), "Rating": F.col("rating"), "Strategy": F.col("strategy"),
             "Score": F.col("risk_score").cast("string"), "Premium": three_decimals("premium_factor")}
    report = F.concat_ws(
        "\n", F.concat(F.lit("County: "), "county_name", F.lit(", "), "state"),
        *[F.concat(F.lit(f"{title}: "), value) for title, value in lines.items()])
    return rows.select(*KEY, "zone", "loss_factor", "frequency_factor", "trend_factor", "rating", "strategy",
                       report.alias("report"))


def territory_assessment_text(profile: DataFrame, commentary: DataFrame | None = None) -> DataFrame:
    """Underwriting report per county from the zone, rules and territory evaluation.

    The report is assembled from rule outputs of the county's own row;
    ``commentary`` (county triple plus ``commentary`` text, for example
    generated by a text model) is appended when given.
    """
    out = with_territory(with_classification(profile)).withColumn("risk_assessment_text", assessment_text())
    if commentary is not None:
        out = out.join(commentary.select(*KEY, "commentary"), KEY, "left").withColumn(
            "risk_assessment_text",
            F.concat_ws("\n", "risk_assessment_text",
                        F.concat(F.lit("Commentary: "), F.col("commentary"))))
    return out.select(*KEY, "preliminary_risk_classification", "territory_class", "rating_factor",
                      "risk_score", "premium_factor", "value_limit", "appetite", "risk_assessment_text")
