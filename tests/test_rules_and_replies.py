"""Hand-built cases for the scoring rules and the reply parsers."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from galecast.operators import replies, rules
from galecast.operators.inference import wrap_response

KEYS = ("county_fips", "county_name", "state")


def _conditions(spark, rows):
    cols = ["county_fips", "county_name", "state", "current_activity_level", "current_severe_threats",
            "annual_event_frequency", "worst_case_event", "recent_5yr_damage", "total_historical_damage",
            "suggested_priority"]
    return spark.createDataFrame(rows, cols)


def test_alert_rules_worked_examples(spark):
    df = _conditions(spark, [
        ("001", "A", "S", 50, 0, 15.0, 0, 0, 0, "MEDIUM"),          # busy against its yearly rate
        ("002", "B", "S", 3, 2, 1.0, 50_000_000, 0, 0, "HIGH"),      # two severe, mid-size history
        ("003", "C", "S", 1, 0, 0.4, 0, 5_000_000, 6_000_000, "LOW"),  # small recent damage
        ("004", "D", "S", 1, 1, 0.2, 2_000_000_000, 150_000_000, 200_000_000, "LOW"),
    ])
    out = {r.county_fips: r for r in rules.rule_alert_triggers(df).collect()}
    assert out["001"].is_abnormal_activity is True
    assert out["002"].should_alert_customers is False
    assert out["003"].has_increasing_risk is False
    assert out["004"].should_alert_customers is True and out["004"].has_increasing_risk is True
    assert out["002"].alert_context == "Active severe threats detected: 2"
    assert out["001"].alert_context == "Activity level significantly above historical average"
    assert out["003"].alert_context == "Activity level significantly above historical average"


def test_risk_score_and_premium(spark):
    cols = ["county_fips", "county_name", "state", "total_historical_damage", "total_historical_events",
            "current_activity_level", "volatility_category"]
    df = spark.createDataFrame([
        ("1", "X", "S", 2_000_000_000, 1500, 12, "HIGH_VOLATILITY"),  # 85+10+10+5 capped at 100
        ("2", "Y", "S", 5_000_000, 150, 0, "LOW_VOLATILITY"),         # 25-5 = 20
        ("3", "Z", "S", None, 10, 1, "LOW_VOLATILITY"),               # missing damage
    ], cols)
    out = {r.county_fips: r for r in rules.rule_risk_classifications(df).collect()}
    assert out["1"].risk_score == 100 and out["1"].risk_tier == "EXTREME"
    assert abs(out["1"].premium_factor - 4.5) < 1e-12
    assert out["1"].primary_hazard == "HAIL" and out["1"].confidence_level == 0.9
    assert out["2"].risk_score == 20 and out["2"].risk_tier == "LOW"
    assert out["2"].primary_hazard == "FLOOD" and out["2"].confidence_level == 0.7
    assert abs(out["2"].premium_factor - (0.5 + 0.7 * 0.25)) < 1e-12
    assert out["3"].risk_score is None


def _reply_frame(spark, rows):
    ts = datetime(2025, 5, 2, tzinfo=timezone.utc)
    data = [(i, task, "001", "A", "S", "m", ts, status, resp) for i, (task, status, resp) in enumerate(rows)]
    return spark.createDataFrame(
        data, "reply_id long, task string, county_fips string, county_name string, state string, "
              "model string, requested_at timestamp, status string, response string")


def test_reply_text_status(spark):
    # Replies below are made up for the test, including broken ones.
    df = _reply_frame(spark, [
        ("narrative", "", wrap_response("fine text")),
        ("narrative", "quota exceeded", None),
        ("narrative", "", '{"candidates": [{"content": {"parts": [{"text": "cut'),
        ("narrative", "", '{"candidates": []}'),
        ("narrative", "", '{"candidates": [{"content": {"parts": [{"text": 5}]}}]}'),
    ])
    out = [(r.text, r.reply_status) for r in replies.reply_texts(df).orderBy("reply_id").collect()]
    assert out == [("fine text", "OK"), (None, "FAILED"), (None, "UNREADABLE"), (None, "EMPTY"),
                   (None, "EMPTY")]


def test_classification_parsing_rejects_wrong_kinds(spark):
    # Made-up classification answers with wrong kinds mixed in.
    texts = [
        ' {"risk_score": 72, "risk_tier": "high", "confidence_level": 0.8, "primary_hazard": "HAIL", '
        '"premium_factor": 2} ',
        '{"risk_score": "72", "risk_tier": 3, "confidence_level": "0.8"}',
        '{"risk_score": 72.5}',
        'not json at all',
        '[1, 2]',
    ]
    df = _reply_frame(spark, [("classification", "", wrap_response(t)) for t in texts])
    out = replies.reply_classifications(replies.reply_texts(df)).orderBy("reply_id").collect()
    assert (out[0].parsed, out[0].risk_score, out[0].risk_tier, out[0].premium_factor) == (True, 72, "high", 2.0)
    assert (out[1].parsed, out[1].risk_score, out[1].risk_tier, out[1].confidence_level) == (True, None, None, None)
    assert out[2].risk_score is None
    assert out[3].parsed is False and out[4].parsed is False


def test_strict_alert_answers(spark):
    answers = ["TRUE", " false\n", "TRUE.", "Yes", "I cannot answer that", "True"]
    df = _reply_frame(spark, [("customer_alert", "", wrap_response(a)) for a in answers])
    out = [r.answer for r in replies.reply_alert_flags(replies.reply_texts(df)).orderBy("reply_id").collect()]
    assert out == [True, False, None, None, None, True]


def test_upsert_latest_outputs_is_idempotent(spark, tmp_path):
    from galecast.session import scratch_path

    ts = [datetime(2025, 5, d, tzinfo=timezone.utc) for d in (2, 3, 4)]
    rows = [(1, "narrative", "001", "A", "S", "m", ts[0], "", wrap_response("old")),
            (2, "narrative", "001", "A", "S", "m", ts[2], "", wrap_response("new")),
            (3, "narrative", "001", "A", "S", "m", ts[1], "", wrap_response("late but older"))]
    schema = ("reply_id long, task string, county_fips string, county_name string, state string, "
              "model string, requested_at timestamp, status string, response string")
    root = scratch_path(spark, "upsert-test")
    replies.upsert_latest_outputs(spark, root, spark.createDataFrame(rows[:2], schema))
    t = replies.upsert_latest_outputs(spark, root, spark.createDataFrame(rows[2:], schema))
    again = replies.upsert_latest_outputs(spark, root, spark.createDataFrame(rows, schema))
    for table in (t, again):
        r = table.collect()
        assert len(r) == 1 and r[0].text == "new" and r[0].attempts == 3


def test_response_text_as_written_keeps_json_quotes(spark):
    df = _reply_frame(spark, [("narrative", "", wrap_response('say "hi"'))])
    row = df.select(replies.response_text().alias("plain"),
                    replies.response_text(as_written=True).alias("raw")).first()
    assert row.plain == 'say "hi"'
    assert row.raw == '"say \\"hi\\""'
