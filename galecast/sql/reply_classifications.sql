-- needs: reply_texts
-- Classification replies parsed into typed fields; values of the wrong kind are NULL.
WITH t AS (
  SELECT *, regexp_replace(text, '^\s+|\s+$', '', 'g') AS tt FROM reply_texts WHERE task = 'classification'
), o AS (
  SELECT *, CASE WHEN json_valid(tt) AND json_type(tt) = 'OBJECT' THEN tt END AS j FROM t
)
SELECT reply_id, county_fips, county_name, state, requested_at, j IS NOT NULL AS parsed,
       CASE WHEN json_type(j, '$.risk_score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.risk_score') AS BIGINT) END AS risk_score,
       CASE WHEN json_type(j, '$.risk_tier') = 'VARCHAR' THEN json_extract_string(j, '$.risk_tier') END AS risk_tier,
       CASE WHEN json_type(j, '$.confidence_level') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.confidence_level') AS DOUBLE) END AS confidence_level,
       CASE WHEN json_type(j, '$.primary_hazard') = 'VARCHAR' THEN json_extract_string(j, '$.primary_hazard') END AS primary_hazard,
       CASE WHEN json_type(j, '$.premium_factor') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.premium_factor') AS DOUBLE) END AS premium_factor
FROM o
