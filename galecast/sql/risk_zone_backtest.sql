-- needs: historical_risk_master
-- Damage of the five years after each cut-off year by the risk zone that counties had at it.
WITH h AS (
  SELECT c.c AS cutoff_year, county_fips, county_name, state,
         coalesce(sum(total_damage) FILTER (WHERE event_year < c.c), 0) AS total,
         coalesce(sum(event_count) FILTER (WHERE event_year < c.c), 0) AS events,
         coalesce(max(max_single_event_damage) FILTER (WHERE event_year < c.c), 0) AS worst,
         coalesce(sum(total_damage) FILTER (WHERE event_year BETWEEN c.c - 5 AND c.c - 1), 0) AS recent,
         coalesce(sum(event_count) FILTER (WHERE event_year BETWEEN c.c - 5 AND c.c - 1), 0) AS recent_events,
         coalesce(sum(total_damage) FILTER (WHERE event_year BETWEEN c.c AND c.c + 4), 0) AS later,
         coalesce(max(max_single_event_damage) FILTER (WHERE event_year BETWEEN c.c AND c.c + 4), 0) AS later_worst
  FROM historical_risk_master, range(1960, 2021) c(c)
  GROUP BY ALL HAVING min(event_year) < c.c
), z AS (
  SELECT *, CASE WHEN (total > 5e8 AND recent > 0.5 * total) OR (worst > 1e8 AND recent_events > 5) THEN 'EXTREME_RISK_ZONE'
                 WHEN total > 1e8 OR recent > 0.3 * total THEN 'HIGH_RISK_ZONE'
                 WHEN total > 1e7 OR events > 50 THEN 'MODERATE_RISK_ZONE' ELSE 'LOW_RISK_ZONE' END AS zone
  FROM h
), g AS (
  SELECT cutoff_year, zone, count(*) AS counties, count(*) FILTER (WHERE later > 0) AS hit_counties,
         CAST(sum(later) AS BIGINT) AS later_damage, max(later_worst) AS worst_later_event
  FROM z GROUP BY ALL
)
SELECT CAST(cutoff_year AS INTEGER) AS cutoff_year, zone, counties, hit_counties, later_damage,
       later_damage / nullif(CAST(sum(later_damage) OVER (PARTITION BY cutoff_year) AS DOUBLE), 0) AS damage_share,
       worst_later_event
FROM g
