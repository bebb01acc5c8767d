-- needs: historical_risk_master
-- Hazards that share months in a county, and the same share over the other counties of its state.
WITH h AS (
  SELECT DISTINCT county_fips, county_name, state, year_month, upper(trim(event_type)) AS hazard FROM historical_risk_master
), c AS (
  SELECT county_fips, county_name, state, count(DISTINCT year_month) AS months FROM h GROUP BY ALL
), p AS (
  SELECT county_fips, county_name, state, a.hazard AS hazard_a, b.hazard AS hazard_b, count(*) AS months_together
  FROM h a JOIN h b USING (county_fips, county_name, state, year_month) WHERE a.hazard < b.hazard GROUP BY ALL
), s AS (
  SELECT p.*, c.months,
         (SELECT coalesce(sum(o.months_together), 0) FROM p o WHERE o.state = p.state AND o.hazard_a = p.hazard_a
            AND o.hazard_b = p.hazard_b) - p.months_together AS peers_together,
         (SELECT sum(o.months) FROM c o WHERE o.state = p.state) - c.months AS peer_months
  FROM p JOIN c USING (county_fips, county_name, state)
), r AS (
  SELECT *, months_together / months AS county_share, peers_together / nullif(peer_months, 0) AS peer_share FROM s
)
SELECT county_fips, county_name, state, hazard_a, hazard_b, months_together, county_share, peer_share,
       county_share / nullif(peer_share, 0) AS ratio
FROM r
