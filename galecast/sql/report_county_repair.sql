-- needs: historical_risk_master, load_report_feeds
-- Each report with its county: by exact names, by a name that only one county has, or by the nearest matched report.
WITH k AS (
  SELECT DISTINCT upper(trim(county_name)) AS c, upper(trim(state)) AS s FROM historical_risk_master
), r AS (
  SELECT *, row_number() OVER () AS n, upper(trim(county)) AS c, upper(trim(state)) AS s,
         CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN radians(latitude) END AS lat, radians(longitude) AS lon
  FROM load_report_feeds
), f AS (
  SELECT r.*, (c, s) IN (SELECT (c, s) FROM k) AS matched, c IN (SELECT c FROM k) AS known_name, s IN (SELECT s FROM k) AS known_state,
         (SELECT count(*) FROM k WHERE k.c = r.c) AS homes, (SELECT min(k.s) FROM k WHERE k.c = r.c) AS home
  FROM r
), d AS (
  SELECT a.n, b.c, b.s, round(2 * 3958.8 * asin(sqrt(
           sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2)), 3) AS miles
  FROM f a JOIN f b ON coalesce(b.matched, false) AND a.lat IS NOT NULL AND b.lat IS NOT NULL
    AND (NOT coalesce(a.known_name, false) OR a.c = b.c) AND (NOT coalesce(a.known_state, false) OR a.s = b.s)
  WHERE NOT coalesce(a.matched, false)
), near AS (
  SELECT n, min((miles, c, s)) AS best FROM d WHERE miles <= 50 GROUP BY n
), b AS (
  SELECT f.*, best, CASE WHEN matched THEN 'MATCH' WHEN NOT coalesce(known_state, false) AND homes = 1 THEN 'NAME'
                         WHEN best IS NOT NULL THEN 'POSITION' ELSE 'NONE' END AS found_by
  FROM f LEFT JOIN near USING (n)
)
SELECT report_type, "timestamp", location, county, state,
       CASE found_by WHEN 'MATCH' THEN c WHEN 'NAME' THEN c WHEN 'POSITION' THEN best[2] END AS found_county,
       CASE found_by WHEN 'MATCH' THEN s WHEN 'NAME' THEN home WHEN 'POSITION' THEN best[3] END AS found_state, found_by
FROM b
