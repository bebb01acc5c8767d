-- needs: enriched_location_master
-- Territory class, loss concentration, trajectory, rating factor and portfolio strategy.
WITH c AS (
  SELECT *,
         CASE WHEN total_historical_damage >= 1e9 THEN 'EXTREME' WHEN total_historical_damage >= 1e8 THEN 'HIGH'
              WHEN total_historical_damage >= 1e7 THEN 'MODERATE' WHEN total_historical_damage IS NOT NULL THEN 'LOW' END AS territory_class,
         CASE WHEN total_historical_events >= 1000 THEN 'HIGH' WHEN total_historical_events >= 500 THEN 'MODERATE'
              ELSE 'LOW' END AS frequency_class,
         worst_case_event / nullif(CAST(total_historical_damage AS DOUBLE), 0) AS worst_event_share,
         CASE WHEN recent_5yr_damage > 0.3 * total_historical_damage OR risk_trend = 'INCREASING_RISK' THEN 'DETERIORATING'
              WHEN total_historical_damage >= 1e9 AND recent_5yr_damage < 1e8 THEN 'IMPROVING' ELSE 'STABLE' END AS trajectory
  FROM enriched_location_master
)
SELECT county_fips, county_name, state, territory_class, frequency_class, worst_event_share,
       CASE WHEN worst_case_event >= 1e9 THEN 'CATASTROPHE_MODELLING' WHEN worst_event_share >= 0.5 THEN 'HIGH_ATTACHMENT'
            ELSE 'STANDARD' END AS concentration,
       trajectory,
       CAST(CASE territory_class WHEN 'EXTREME' THEN CASE WHEN trajectory = 'IMPROVING' THEN 1.30 ELSE 1.35 END
            WHEN 'HIGH' THEN 1.225 WHEN 'MODERATE' THEN 1.05 WHEN 'LOW' THEN 0.90 END AS DOUBLE) AS rating_factor,
       CASE territory_class WHEN 'EXTREME' THEN 'CAP_500M' WHEN 'HIGH' THEN 'MONITOR_1B' WHEN 'MODERATE' THEN 'STANDARD'
            WHEN 'LOW' THEN 'STANDARD' END AS value_limit,
       CASE WHEN worst_case_event > 1e9 THEN 'LOW' WHEN worst_case_event >= 1e8 THEN 'STANDARD'
            WHEN worst_case_event IS NOT NULL THEN 'HIGHER_RETENTION' END AS attachment,
       CASE territory_class WHEN 'EXTREME' THEN CASE WHEN trajectory = 'DETERIORATING' THEN 'RESTRICT' ELSE 'SELECTIVE' END
            WHEN 'HIGH' THEN 'MONITOR' WHEN 'MODERATE' THEN 'STANDARD' WHEN 'LOW' THEN 'GROWTH' END AS appetite
FROM c
