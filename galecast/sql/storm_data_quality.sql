-- Per yearly file: missing codes, repeats, bad durations and late filings.
WITH d AS (SELECT shard_year, count(*) AS n FROM (SELECT DISTINCT * FROM storm_events) GROUP BY shard_year),
     i AS (SELECT shard_year, count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS n
           FROM storm_events GROUP BY shard_year)
SELECT s.shard_year,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE cz_fips_code IS NULL) AS BIGINT) AS null_county_code,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows,
       CAST(count(*) - any_value(i.n) AS BIGINT) AS repeated_event_ids,
       CAST(count(*) FILTER (WHERE event_end_time IS NULL) AS BIGINT) AS null_end_time,
       CAST(count(*) FILTER (WHERE event_end_time < event_begin_time) AS BIGINT) AS end_before_begin,
       CAST(count(*) FILTER (WHERE year(event_begin_time) <> s.shard_year) AS BIGINT) AS late_filed,
       s.shard_year BETWEEN 1950 AND 2025 AS in_scan_range
FROM storm_events s JOIN d USING (shard_year) JOIN i USING (shard_year)
GROUP BY s.shard_year
