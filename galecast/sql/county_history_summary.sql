-- needs: historical_risk_master
-- Lifetime per-county summary of the history table.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY county_fips, county_name, state
                               ORDER BY total_damage DESC, event_type ASC) AS rn
  FROM historical_risk_master
)
SELECT county_fips, county_name, state,
       CAST(count(DISTINCT year_month) AS BIGINT) AS months_with_events,
       CAST(count(DISTINCT event_type) AS BIGINT) AS event_type_diversity,
       CAST(sum(event_count) AS BIGINT) AS total_historical_events,
       CAST(sum(total_damage) AS BIGINT) AS total_historical_damage,
       sum(total_damage) / CAST((2025 - 1950) * 12 AS DOUBLE) AS avg_monthly_damage,
       stddev_samp(total_damage) AS damage_volatility,
       max(max_single_event_damage) AS worst_case_event,
       CAST(sum(total_deaths) AS BIGINT) AS total_historical_deaths,
       CAST(sum(total_injuries) AS BIGINT) AS total_historical_injuries,
       CAST(sum(CASE WHEN event_year >= 2020 THEN total_damage ELSE 0 END) AS BIGINT) AS recent_5yr_damage,
       CAST(sum(CASE WHEN event_year >= 2020 THEN event_count ELSE 0 END) AS BIGINT) AS recent_5yr_events,
       string_agg(DISTINCT seasonal_risk_period, ', ' ORDER BY seasonal_risk_period) AS seasonal_patterns,
       list({'event_type': event_type, 'total_damage': total_damage} ORDER BY rn) FILTER (WHERE rn <= 3)
         AS top_damage_event_types
FROM ranked
GROUP BY county_fips, county_name, state
