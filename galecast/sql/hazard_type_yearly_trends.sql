-- Nationwide yearly totals per hazard type.
SELECT upper(trim(event_type)) AS hazard, CAST(year(event_begin_time) AS INTEGER) AS event_year,
       CAST(count(*) AS BIGINT) AS events,
       CAST(sum(coalesce(damage_property, 0) + coalesce(damage_crops, 0)) AS BIGINT) AS total_damage,
       CAST(sum(coalesce(deaths_direct, 0) + coalesce(deaths_indirect, 0)) AS BIGINT) AS total_deaths,
       CAST(sum(coalesce(injuries_direct, 0) + coalesce(injuries_indirect, 0)) AS BIGINT) AS total_injuries,
       CAST(count(DISTINCT (cz_fips_code, cz_name, state)) AS BIGINT) AS counties
FROM storm_events
WHERE shard_year BETWEEN 1950 AND 2025 AND cz_fips_code IS NOT NULL
GROUP BY ALL
