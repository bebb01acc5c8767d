-- needs: enriched_location_master
-- Counties per state and risk zone with damage, activity and trend totals.
SELECT state, preliminary_risk_classification, CAST(count(*) AS BIGINT) AS counties,
       CAST(sum(total_historical_damage) AS BIGINT) AS total_damage, CAST(sum(recent_5yr_damage) AS BIGINT) AS recent_damage,
       CAST(count(*) FILTER (WHERE current_activity_level > 0) AS BIGINT) AS active_counties,
       CAST(sum(current_severe_threats) AS BIGINT) AS severe_threats,
       CAST(count(*) FILTER (WHERE risk_trend = 'INCREASING_RISK') AS BIGINT) AS increasing_trend,
       CAST(count(*) FILTER (WHERE volatility_category = 'HIGH_VOLATILITY') AS BIGINT) AS high_volatility
FROM enriched_location_master GROUP BY ALL
