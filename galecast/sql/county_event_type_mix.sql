-- needs: historical_risk_master
-- Share of each event type in a county's events and damage, with a damage rank.
WITH m AS (
  SELECT county_fips, county_name, state, event_type, CAST(sum(event_count) AS BIGINT) AS events,
         CAST(sum(total_damage) AS BIGINT) AS damage
  FROM historical_risk_master GROUP BY ALL
)
SELECT *, events / CAST(sum(events) OVER w AS DOUBLE) AS event_share,
       damage / nullif(CAST(sum(damage) OVER w AS DOUBLE), 0) AS damage_share,
       CAST(row_number() OVER (PARTITION BY county_fips, county_name, state ORDER BY damage DESC, event_type) AS INTEGER)
         AS type_rank
FROM m
WINDOW w AS (PARTITION BY county_fips, county_name, state)
