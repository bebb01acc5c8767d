-- needs: enriched_location_master, latest_model_outputs
-- One prediction row per county from the profile and the latest model answers.
WITH p AS (
  SELECT county_fips, county_name, state,
         max(text) FILTER (WHERE task = 'narrative') AS narrative,
         max(text) FILTER (WHERE task = 'classification') AS cls,
         max(text) FILTER (WHERE task = 'abnormal_activity') AS abnormal,
         max(text) FILTER (WHERE task = 'customer_alert') AS customer
  FROM latest_model_outputs GROUP BY ALL
), j AS (
  SELECT e.county_fips, e.county_name, e.state, e.total_historical_damage, e.recent_5yr_damage, e.current_activity_level,
         p.narrative, p.abnormal, p.customer,
         CASE WHEN json_valid(regexp_replace(p.cls, '^\s+|\s+$', '', 'g'))
               AND json_type(regexp_replace(p.cls, '^\s+|\s+$', '', 'g')) = 'OBJECT'
              THEN regexp_replace(p.cls, '^\s+|\s+$', '', 'g') END AS c
  FROM enriched_location_master e
  LEFT JOIN p ON e.county_fips = p.county_fips AND e.county_name = p.county_name AND e.state = p.state
)
SELECT county_fips, county_name, state, narrative AS risk_narrative,
       CASE WHEN json_type(c, '$.risk_score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(c, '$.risk_score') AS BIGINT) END AS risk_score,
       CASE WHEN json_type(c, '$.risk_tier') = 'VARCHAR' THEN json_extract_string(c, '$.risk_tier') END AS risk_tier,
       CASE WHEN json_type(c, '$.confidence_level') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(c, '$.confidence_level') AS DOUBLE) END AS confidence_level,
       CASE WHEN json_type(c, '$.primary_hazard') = 'VARCHAR' THEN json_extract_string(c, '$.primary_hazard') END AS primary_hazard,
       CASE WHEN json_type(c, '$.premium_factor') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(c, '$.premium_factor') AS DOUBLE) END AS premium_factor,
       coalesce(lower(regexp_replace(abnormal, '^\s+|\s+$', '', 'g')) = 'true', false) AS has_abnormal_activity,
       coalesce(lower(regexp_replace(customer, '^\s+|\s+$', '', 'g')) = 'true', false) AS customer_alert_needed,
       total_historical_damage, recent_5yr_damage, current_activity_level,
       TIMESTAMPTZ '2025-05-01 00:00:00+00' AS synthesis_timestamp
FROM j
