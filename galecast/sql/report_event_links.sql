-- needs: load_report_feeds
-- Each report with the nearest official event of its hazard and county within 24 hours, if there is one.
WITH r AS (
  SELECT *, row_number() OVER () AS n, upper(trim(county)) AS fc, upper(trim(state)) AS fs, epoch_us("timestamp") AS at
  FROM load_report_feeds
), e AS (
  SELECT event_id, upper(trim(cz_name)) AS fc, upper(trim(state)) AS fs, epoch_us(event_begin_time) AS at,
         CASE WHEN upper(trim(event_type)) IN ('HAIL', 'TORNADO') THEN upper(trim(event_type))
              WHEN contains(upper(event_type), 'WIND') THEN 'WIND' END AS report_type
  FROM storm_events WHERE shard_year BETWEEN 1950 AND 2025
), m AS (
  SELECT r.n, min((abs(r.at - e.at), e.event_id)) AS best
  FROM r JOIN e ON r.fc = e.fc AND r.fs = e.fs AND r.report_type = e.report_type AND abs(r.at - e.at) <= 86400000000
  GROUP BY r.n
)
SELECT report_type, "timestamp", location, county, state, best[2] AS event_id, best[1] // 60000000 AS gap_minutes
FROM r LEFT JOIN m USING (n)
