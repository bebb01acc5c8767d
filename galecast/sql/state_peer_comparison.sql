-- needs: enriched_location_master
-- Percentile rank of each county within its state and damage against the state median.
SELECT county_fips, county_name, state,
       CAST(count(*) OVER s AS BIGINT) AS state_counties,
       CASE WHEN count(*) OVER s = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY state ORDER BY total_historical_damage NULLS FIRST) - 1) / CAST(count(*) OVER s - 1 AS DOUBLE) END AS damage_pct,
       CASE WHEN count(*) OVER s = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY state ORDER BY total_historical_events NULLS FIRST) - 1) / CAST(count(*) OVER s - 1 AS DOUBLE) END AS events_pct,
       CASE WHEN count(*) OVER s = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY state ORDER BY recent_5yr_damage NULLS FIRST) - 1) / CAST(count(*) OVER s - 1 AS DOUBLE) END AS recent_pct,
       CASE WHEN count(*) OVER s = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY state ORDER BY current_activity_level NULLS FIRST) - 1) / CAST(count(*) OVER s - 1 AS DOUBLE) END AS activity_pct,
       total_historical_damage / nullif(median(total_historical_damage) OVER s, 0) AS damage_vs_state_median
FROM enriched_location_master
WINDOW s AS (PARTITION BY state)
