-- needs: prediction_synthesis, latest_model_outputs
-- The prediction table plus each county's latest monitoring answer or a no-threat default.
SELECT p.county_fips, p.county_name, p.state, p.risk_narrative, p.risk_score, p.has_abnormal_activity,
       p.customer_alert_needed, p.current_activity_level, coalesce(m.text, 'No current threats') AS monitoring_status
FROM prediction_synthesis p
LEFT JOIN (SELECT * FROM latest_model_outputs WHERE task = 'monitoring') m
  ON p.county_fips = m.county_fips AND p.county_name = m.county_name AND p.state = m.state
