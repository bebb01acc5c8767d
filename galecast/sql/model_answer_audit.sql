-- needs: latest_model_outputs, reply_classifications, rule_risk_classifications
-- Each county's latest model classification checked for range, consistency and agreement with the rules.
WITH a AS (
  SELECT c.*, r.risk_score AS rule_score, r.risk_tier AS rule_tier, r.primary_hazard AS rule_hazard
  FROM latest_model_outputs l JOIN reply_classifications c USING (reply_id)
  LEFT JOIN rule_risk_classifications r
    ON r.county_fips = l.county_fips AND r.county_name = l.county_name AND r.state = l.state
  WHERE l.task = 'classification'
)
SELECT county_fips, county_name, state, reply_id, risk_score, risk_tier,
       coalesce(risk_score BETWEEN 0 AND 100 AND risk_tier IN ('LOW', 'MEDIUM', 'HIGH', 'EXTREME')
                AND confidence_level BETWEEN 0 AND 1 AND premium_factor BETWEEN 0.5 AND 5
                AND primary_hazard IN ('HAIL', 'HURRICANE', 'SEVERE_STORM', 'FLOOD', 'MIXED_PERILS'), false) AS valid,
       CASE WHEN risk_score >= 80 THEN risk_tier = 'EXTREME' WHEN risk_score >= 60 THEN risk_tier = 'HIGH'
            WHEN risk_score >= 40 THEN risk_tier = 'MEDIUM' WHEN risk_score < 40 THEN risk_tier = 'LOW' END AS tier_fits_score,
       CASE WHEN risk_tier IS NULL OR premium_factor IS NULL THEN NULL
            ELSE (risk_tier = 'EXTREME' AND premium_factor BETWEEN 3 AND 5) OR (risk_tier = 'HIGH' AND premium_factor BETWEEN 2 AND 3)
              OR (risk_tier = 'MEDIUM' AND premium_factor BETWEEN 1.2 AND 2)
              OR (risk_tier = 'LOW' AND premium_factor BETWEEN 0.5 AND 1.2) END AS premium_fits_tier,
       rule_score, risk_score - rule_score AS score_gap, risk_tier = rule_tier AS same_tier,
       primary_hazard = rule_hazard AS same_hazard
FROM a
