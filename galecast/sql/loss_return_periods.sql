-- needs: historical_risk_master
-- Mean yearly loss and the loss reached once in 5, 10, 25 and 50 years, per county, state and nationwide.
WITH y AS (
  SELECT * FROM historical_risk_master WHERE event_year BETWEEN 1950 AND 2024
), s AS (
  SELECT 'COUNTY' AS scope, county_fips, county_name, state, event_year, total_damage FROM y
  UNION ALL SELECT 'STATE', NULL, NULL, state, event_year, total_damage FROM y
  UNION ALL SELECT 'ALL', NULL, NULL, NULL, event_year, total_damage FROM y
), l AS (
  SELECT scope, county_fips, county_name, state, event_year, CAST(sum(total_damage) AS BIGINT) AS loss FROM s GROUP BY ALL
), g AS (
  SELECT scope, county_fips, county_name, state, list(loss ORDER BY loss DESC) AS losses, sum(loss) / 75.0 AS mean_loss,
         CAST(count(*) FILTER (WHERE loss > 0) AS INTEGER) AS loss_years
  FROM l GROUP BY ALL
)
SELECT scope, county_fips, county_name, state, p.n AS return_period, coalesce(losses[p.k], 0) AS loss,
       CAST(mean_loss AS DOUBLE) AS average_annual_loss, loss_years
FROM g, (VALUES (5, 15), (10, 7), (25, 3), (50, 1)) p(n, k)
