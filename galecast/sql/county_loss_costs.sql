-- needs: historical_risk_master
-- Expected yearly loss per county, weighing its own record against its state's.
WITH y AS (
  SELECT county_fips, county_name, state, event_year, CAST(sum(total_damage) AS DOUBLE) AS loss
  FROM historical_risk_master WHERE event_year BETWEEN 1950 AND 2024 GROUP BY ALL
), filled AS (
  SELECT c.county_fips, c.county_name, c.state, coalesce(y.loss, 0) AS loss
  FROM (SELECT DISTINCT county_fips, county_name, state FROM y) c
  CROSS JOIN (SELECT unnest(range(1950, 2025)) AS year) n
  LEFT JOIN y ON y.county_fips = c.county_fips AND y.county_name = c.county_name AND y.state = c.state
    AND y.event_year = n.year
), c AS (
  SELECT county_fips, county_name, state, avg(loss) AS own_loss, var_samp(loss) AS v FROM filled GROUP BY ALL
), s AS (
  SELECT state, avg(own_loss) AS state_loss, avg(v) / 75 AS chance,
         CASE WHEN count(*) > 1 THEN var_samp(own_loss) END - avg(v) / 75 AS between_counties
  FROM c GROUP BY state
), z AS (
  SELECT *, CASE WHEN between_counties > 0 THEN round(between_counties / (between_counties + chance), 6) ELSE 0 END
              AS credibility
  FROM s
)
SELECT county_fips, county_name, state, own_loss, state_loss, credibility,
       credibility * own_loss + (1 - credibility) * state_loss AS expected_loss
FROM c JOIN z USING (state)
