-- needs: enriched_location_master, load_report_feeds, latest_model_outputs
-- Answers whose prompt would read differently on 2025-05-12. Within one year only activity, severe threats and the zone
-- can change, so prompts with the whole risk context differ exactly when one of these does.
WITH a AS (
  SELECT o.task, o.requested_at, e.*,
    (SELECT count(*) FROM load_report_feeds r WHERE r.county = e.county_name AND r.state = e.state
       AND r."timestamp" > o.requested_at - INTERVAL 721 HOUR) AS activity_then,
    (SELECT count(*) FROM load_report_feeds r WHERE r.county = e.county_name AND r.state = e.state
       AND r."timestamp" > TIMESTAMPTZ '2025-05-12 00:00:00+00' - INTERVAL 721 HOUR) AS activity_now,
    (SELECT count(*) FROM load_report_feeds r WHERE r.county = e.county_name AND r.state = e.state
       AND severity_category = 'SEVERE' AND r."timestamp" > o.requested_at - INTERVAL 721 HOUR) AS severe_then,
    (SELECT count(*) FROM load_report_feeds r WHERE r.county = e.county_name AND r.state = e.state
       AND severity_category = 'SEVERE'
       AND r."timestamp" > TIMESTAMPTZ '2025-05-12 00:00:00+00' - INTERVAL 721 HOUR) AS severe_now
  FROM latest_model_outputs o JOIN enriched_location_master e USING (county_fips, county_name, state)
), s AS (
  SELECT *, unnest([{'side': 'then', 'severe': severe_then}, {'side': 'now', 'severe': severe_now}], recursive := true) FROM a
), z AS (
  SELECT *, CASE
    WHEN (total_historical_damage > 5e8 AND recent_5yr_damage > 0.5 * total_historical_damage) OR severe > 10
      OR (worst_case_event > 1e8 AND recent_5yr_events > 5) THEN 'EXTREME_RISK_ZONE'
    WHEN total_historical_damage > 1e8 OR (severe > 3 AND worst_case_event > 1e7)
      OR recent_5yr_damage > 0.3 * total_historical_damage THEN 'HIGH_RISK_ZONE'
    WHEN total_historical_damage > 1e7 OR total_historical_events > 50 THEN 'MODERATE_RISK_ZONE'
    ELSE 'LOW_RISK_ZONE' END AS zone
  FROM s
), w AS (
  SELECT county_fips, county_name, state, task, requested_at, activity_then, activity_now, severe_then, severe_now,
         max(zone) FILTER (side = 'then') AS zone_then, max(zone) FILTER (side = 'now') AS zone_now
  FROM z GROUP BY ALL
)
SELECT *, CASE WHEN task IN ('narrative', 'monitoring')
                 THEN activity_then <> activity_now OR severe_then <> severe_now OR zone_then <> zone_now
               WHEN task = 'classification' THEN activity_then <> activity_now
               WHEN task = 'abnormal_activity' THEN activity_then <> activity_now OR severe_then <> severe_now
               WHEN task = 'customer_alert' THEN severe_then <> severe_now
               ELSE false END AS stale
FROM w
