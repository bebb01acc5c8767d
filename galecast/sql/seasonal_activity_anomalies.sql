-- needs: enriched_location_master
-- Active counties' last 30 days of reports beside the events of 1 to 30 April in every year from 1950 to 2024.
WITH c AS (
  SELECT cz_fips_code AS county_fips, cz_name AS county_name, state, year(event_begin_time) AS y, count(*) AS n
  FROM storm_events
  WHERE shard_year BETWEEN 1950 AND 2025 AND month(event_begin_time) = 4 AND year(event_begin_time) BETWEEN 1950 AND 2024
    AND (upper(trim(event_type)) IN ('HAIL', 'TORNADO') OR contains(upper(event_type), 'WIND'))
  GROUP BY ALL
)
SELECT p.county_fips, p.county_name, p.state, p.current_activity_level, coalesce(sum(n), 0) / 75.0 AS seasonal_mean,
       coalesce(max(n), 0) AS seasonal_max,
       CAST(count(*) FILTER (WHERE n >= p.current_activity_level) AS INTEGER) AS years_reached,
       p.current_activity_level / (nullif(sum(n), 0) / 75.0) AS activity_ratio
FROM enriched_location_master p LEFT JOIN c USING (county_fips, county_name, state)
WHERE p.current_activity_level > 0
GROUP BY p.county_fips, p.county_name, p.state, p.current_activity_level
