-- needs: enriched_location_master
-- The three alert flags per active county by the alert rules.
WITH a AS (
  SELECT *, total_historical_damage - recent_5yr_damage AS prior,
         length(CAST(CAST(floor(abs(current_activity_level)) AS HUGEINT) AS VARCHAR)) AS da,
         length(CAST(CAST(floor(abs(annual_event_frequency)) AS HUGEINT) AS VARCHAR)) AS df
  FROM enriched_location_master WHERE current_activity_level > 0
)
SELECT county_fips, county_name, state, current_activity_level, current_severe_threats,
       da > df OR current_severe_threats >= 5 OR (current_activity_level >= 50 AND current_severe_threats >= 1)
         OR (current_activity_level >= 10 AND current_activity_level > 3 * annual_event_frequency) AS is_abnormal_activity,
       (worst_case_event >= 1e9 AND current_severe_threats >= 1) OR (worst_case_event >= 1e8 AND current_severe_threats >= 3)
         OR (worst_case_event >= 1e7 AND current_severe_threats >= 5) OR current_severe_threats >= 10 AS should_alert_customers,
       recent_5yr_damage >= 1e8 OR (recent_5yr_damage >= 1e7 AND prior < 1e8) AS has_increasing_risk,
       CASE WHEN current_severe_threats >= 5 THEN 'CRITICAL' WHEN current_severe_threats >= 2 THEN 'HIGH'
            WHEN current_activity_level >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS alert_priority,
       CASE WHEN current_severe_threats > 0 THEN 'Active severe threats detected: ' || current_severe_threats
            WHEN current_activity_level > 2 * annual_event_frequency THEN 'Activity level significantly above historical average'
            ELSE 'Monitoring for changes' END AS alert_context
FROM a
