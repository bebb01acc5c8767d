-- needs: historical_risk_master
-- Month-of-year events and damage per county with shares of the county total.
WITH m AS (
  SELECT county_fips, county_name, state, event_month, CAST(sum(event_count) AS BIGINT) AS events,
         CAST(sum(total_damage) AS BIGINT) AS damage
  FROM historical_risk_master GROUP BY ALL
)
SELECT *, damage / nullif(CAST(sum(damage) OVER (PARTITION BY county_fips, county_name, state) AS DOUBLE), 0) AS damage_share,
       events / CAST(sum(events) OVER (PARTITION BY county_fips, county_name, state) AS DOUBLE) AS event_share
FROM m
