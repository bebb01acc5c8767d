-- needs: county_history_summary, event_reports_master
-- The profile's activity with report counties and states matched after case and edge-space folding.
WITH r AS (
  SELECT upper(trim(county)) AS fc, upper(trim(state)) AS fs,
         CAST(count(*) AS BIGINT) AS n,
         CAST(count(*) FILTER (WHERE severity_category = 'SEVERE') AS BIGINT) AS sev,
         min(hours_since_report) AS age,
         CAST(count(DISTINCT (county, state)) AS BIGINT) AS variants
  FROM event_reports_master WHERE hours_since_report <= 720
  GROUP BY ALL
), j AS (
  SELECT h.*, coalesce(r.n, 0) AS current_activity_level, coalesce(r.sev, 0) AS current_severe_threats,
         coalesce(r.age, 999999) AS hours_since_activity, coalesce(r.variants, 0) AS matched_variants
  FROM county_history_summary h
  LEFT JOIN r ON upper(trim(h.county_name)) = r.fc AND upper(trim(h.state)) = r.fs
)
SELECT county_fips, county_name, state, CAST(current_activity_level AS BIGINT) AS current_activity_level,
       CAST(current_severe_threats AS BIGINT) AS current_severe_threats,
       CAST(hours_since_activity AS BIGINT) AS hours_since_activity,
       CASE WHEN (total_historical_damage > 5e8 AND recent_5yr_damage > 0.5 * total_historical_damage)
                 OR current_severe_threats > 10 OR (worst_case_event > 1e8 AND recent_5yr_events > 5)
              THEN 'EXTREME_RISK_ZONE'
            WHEN total_historical_damage > 1e8 OR (current_severe_threats > 3 AND worst_case_event > 1e7)
                 OR recent_5yr_damage > 0.3 * total_historical_damage
              THEN 'HIGH_RISK_ZONE'
            WHEN total_historical_damage > 1e7 OR total_historical_events > 50 THEN 'MODERATE_RISK_ZONE'
            ELSE 'LOW_RISK_ZONE' END AS preliminary_risk_classification,
       CAST(matched_variants AS BIGINT) AS matched_variants
FROM j
