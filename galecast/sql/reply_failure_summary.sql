-- needs: reply_texts, reply_classifications, reply_alert_flags
-- Per task and model: calls, failures by kind, retried pairs and unusable answers.
WITH t AS (
  SELECT r.*, m.model, c.parsed, c.risk_score, a.answer
  FROM reply_texts r JOIN model_replies m USING (reply_id)
  LEFT JOIN reply_classifications c USING (reply_id)
  LEFT JOIN reply_alert_flags a USING (reply_id)
), p AS (
  SELECT task, model, county_fips, county_name, state, count(*) AS calls
  FROM t GROUP BY ALL
)
SELECT t.task, t.model, CAST(count(*) AS BIGINT) AS calls,
       CAST(count(*) FILTER (WHERE reply_status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE reply_status = 'UNREADABLE') AS BIGINT) AS unreadable,
       CAST(count(*) FILTER (WHERE reply_status = 'EMPTY') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE reply_status = 'OK') AS BIGINT) AS ok,
       CAST(any_value(rp.retried) AS BIGINT) AS retried_pairs,
       CAST(count(*) FILTER (WHERE reply_status = 'OK' AND (
              (t.task = 'classification' AND (NOT parsed OR risk_score IS NULL))
           OR (t.task IN ('abnormal_activity', 'customer_alert', 'increasing_risk') AND answer IS NULL))) AS BIGINT)
         AS unusable_answers,
       min(requested_at) AS first_call, max(requested_at) AS last_call
FROM t JOIN (SELECT task, model, count(*) FILTER (WHERE calls > 1) AS retried FROM p GROUP BY ALL) rp
  ON t.task = rp.task AND t.model = rp.model
GROUP BY t.task, t.model
