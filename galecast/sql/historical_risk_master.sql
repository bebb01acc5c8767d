-- County x month x event-type history with row-based trend windows.
WITH ev AS (
  SELECT state_fips_code, cz_fips_code AS county_fips, cz_name AS county_name, state,
         CAST(year(event_begin_time) AS INTEGER) AS event_year,
         CAST(month(event_begin_time) AS INTEGER) AS event_month,
         strftime(event_begin_time, '%Y-%m') AS year_month, event_type,
         coalesce(damage_property, 0) AS pd, coalesce(damage_crops, 0) AS cd,
         coalesce(damage_property, 0) + coalesce(damage_crops, 0) AS dmg,
         coalesce(deaths_direct, 0) + coalesce(deaths_indirect, 0) AS deaths,
         coalesce(injuries_direct, 0) + coalesce(injuries_indirect, 0) AS inj,
         magnitude, tor_f_scale,
         date_diff('hour', date_trunc('hour', event_begin_time), date_trunc('hour', event_end_time)) AS dur
  FROM storm_events
  WHERE shard_year BETWEEN 1950 AND 2025 AND cz_fips_code IS NOT NULL
), agg AS (
  SELECT state_fips_code, county_fips, county_name, state, event_year, event_month, year_month, event_type,
         CAST(count(*) AS BIGINT) AS event_count,
         CAST(sum(pd) AS BIGINT) AS total_property_damage,
         CAST(sum(cd) AS BIGINT) AS total_crop_damage,
         CAST(sum(dmg) AS BIGINT) AS total_damage,
         avg(dmg) AS avg_damage_per_event,
         CAST(max(dmg) AS BIGINT) AS max_single_event_damage,
         CAST(sum(deaths) AS BIGINT) AS total_deaths,
         CAST(sum(inj) AS BIGINT) AS total_injuries,
         avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude,
         string_agg(DISTINCT tor_f_scale, ', ' ORDER BY tor_f_scale) AS tornado_scales_observed,
         avg(dur) AS avg_event_duration_hours,
         CAST(max(dur) AS BIGINT) AS max_event_duration_hours
  FROM ev
  GROUP BY ALL
), trend AS (
  SELECT *,
         avg(total_damage) OVER (PARTITION BY county_fips, county_name, state
                                 ORDER BY year_month, event_type, state_fips_code
                                 ROWS BETWEEN 35 PRECEDING AND CURRENT ROW) AS rolling_3yr_avg_damage,
         lag(total_damage, 12) OVER (PARTITION BY county_fips, county_name, state
                                     ORDER BY year_month, event_type, state_fips_code) AS previous_year_damage,
         CAST(sum(total_damage) OVER (PARTITION BY county_fips, county_name, state ORDER BY year_month)
              AS BIGINT) AS cumulative_historical_damage
  FROM agg
)
SELECT state_fips_code, county_fips, county_name, state, event_year, event_month, year_month, event_type,
       event_count, total_property_damage, total_crop_damage, total_damage, avg_damage_per_event,
       max_single_event_damage, total_deaths, total_injuries, avg_magnitude, max_magnitude,
       tornado_scales_observed, avg_event_duration_hours, max_event_duration_hours,
       rolling_3yr_avg_damage, previous_year_damage, cumulative_historical_damage,
       CASE WHEN previous_year_damage > 0
            THEN (total_damage - previous_year_damage) / CAST(previous_year_damage AS DOUBLE) * 100 END
         AS year_over_year_change_pct,
       CASE WHEN event_month BETWEEN 4 AND 10 THEN 'HIGH_SEASON' ELSE 'LOW_SEASON' END AS seasonal_risk_period,
       TIMESTAMPTZ '2025-05-01 00:00:00+00' AS last_updated_timestamp
FROM trend
