-- needs: historical_risk_master
-- Monthly county damage with a calendar 36-month mean and the value twelve months earlier.
WITH m AS (
  SELECT county_fips, county_name, state, year_month,
         CAST(sum(total_damage) AS BIGINT) AS monthly_damage, CAST(sum(event_count) AS BIGINT) AS month_events,
         CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS mi
  FROM historical_risk_master GROUP BY ALL
)
SELECT a.county_fips, a.county_name, a.state, a.year_month, a.monthly_damage, a.month_events,
       (SELECT avg(b.monthly_damage) FROM m b
         WHERE b.county_fips = a.county_fips AND b.county_name = a.county_name AND b.state = a.state
           AND b.mi BETWEEN a.mi - 35 AND a.mi) AS rolling_36m_avg_damage,
       p.monthly_damage AS previous_year_damage,
       CASE WHEN p.monthly_damage > 0 THEN (a.monthly_damage - p.monthly_damage) / CAST(p.monthly_damage AS DOUBLE) * 100 END
         AS change_pct
FROM m a
LEFT JOIN m p ON p.county_fips = a.county_fips AND p.county_name = a.county_name AND p.state = a.state
             AND p.mi = a.mi - 12
