-- needs: county_history_summary, recent_report_summary
-- County profile: lifetime history joined with recent activity, with trend and risk zone.
WITH j AS (
  SELECT h.*,
         CAST(coalesce(r.preliminary_report_count_30d, 0) AS BIGINT) AS current_activity_level,
         CAST(coalesce(r.severe_reports_30d, 0) AS BIGINT) AS current_severe_threats,
         CAST(coalesce(r.hours_since_last_report, 999999) AS BIGINT) AS hours_since_activity
  FROM county_history_summary h
  LEFT JOIN recent_report_summary r ON h.county_name = r.county AND h.state = r.state
)
SELECT county_fips, county_name, state, total_historical_events, total_historical_damage, avg_monthly_damage,
       damage_volatility, worst_case_event, event_type_diversity, recent_5yr_damage, recent_5yr_events,
       current_activity_level, current_severe_threats, hours_since_activity,
       CASE WHEN damage_volatility / nullif(avg_monthly_damage, 0) > 100 THEN 'HIGH_VOLATILITY'
            WHEN damage_volatility / nullif(avg_monthly_damage, 0) > 10 THEN 'MODERATE_VOLATILITY'
            ELSE 'LOW_VOLATILITY' END AS volatility_category,
       CASE WHEN recent_5yr_damage > total_historical_damage / 75.0 * 10 THEN 'INCREASING_RISK'
            ELSE 'STABLE_OR_DECREASING' END AS risk_trend,
       total_historical_damage / nullif(CAST(total_historical_events AS DOUBLE), 0) AS damage_per_event,
       recent_5yr_events / 5.0 AS annual_event_frequency,
       top_damage_event_types, seasonal_patterns,
       TIMESTAMPTZ '2025-05-01 00:00:00+00' AS last_updated_timestamp,
       CASE WHEN (total_historical_damage > 5e8 AND recent_5yr_damage > 0.5 * total_historical_damage)
                 OR current_severe_threats > 10 OR (worst_case_event > 1e8 AND recent_5yr_events > 5)
              THEN 'EXTREME_RISK_ZONE'
            WHEN total_historical_damage > 1e8 OR (current_severe_threats > 3 AND worst_case_event > 1e7)
                 OR recent_5yr_damage > 0.3 * total_historical_damage
              THEN 'HIGH_RISK_ZONE'
            WHEN total_historical_damage > 1e7 OR total_historical_events > 50 THEN 'MODERATE_RISK_ZONE'
            ELSE 'LOW_RISK_ZONE' END AS preliminary_risk_classification
FROM j
