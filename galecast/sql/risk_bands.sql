-- needs: enriched_location_master
-- Damage, frequency and activity bands per county.
SELECT county_fips, county_name, state,
       CASE WHEN total_historical_damage IS NULL THEN NULL WHEN total_historical_damage >= 1e9 THEN 'EXTREME'
            WHEN total_historical_damage >= 1e8 THEN 'HIGH' WHEN total_historical_damage >= 1e7 THEN 'MEDIUM'
            ELSE 'LOW' END AS damage_band,
       CASE WHEN total_historical_events IS NULL THEN NULL WHEN total_historical_events >= 1000 THEN 'EXTREME'
            WHEN total_historical_events >= 500 THEN 'HIGH' WHEN total_historical_events >= 100 THEN 'MEDIUM'
            ELSE 'LOW' END AS frequency_band,
       CASE WHEN current_activity_level IS NULL THEN NULL WHEN current_activity_level >= 20 THEN 'VERY_ACTIVE'
            WHEN current_activity_level >= 10 THEN 'ACTIVE' WHEN current_activity_level >= 1 THEN 'QUIET'
            ELSE 'DORMANT' END AS activity_band
FROM enriched_location_master
