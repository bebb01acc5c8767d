-- Per feed: repeats, missing measures, unmapped codes, missing places and future rows.
WITH f AS (
  SELECT 'HAIL' AS feed, size IS NULL AS null_m, false AS unmapped, county, state, latitude, longitude,
         "timestamp", "time", md5(CAST(h AS VARCHAR)) AS row_hash
  FROM hail_reports h
  UNION ALL
  SELECT 'TORNADO', f_scale IS NULL,
         f_scale IS NOT NULL AND upper(f_scale) NOT IN ('EF0','EF1','EF2','EF3','EF4','EF5','EF-0','EF-1','EF-2','EF-3',
                                                       'EF-4','EF-5','F0','F1','F2','F3','F4','F5'),
         county, state, latitude, longitude, "timestamp", "time", md5(CAST(t AS VARCHAR))
  FROM tornado_reports t
  UNION ALL
  SELECT 'WIND', speed IS NULL, false, county, state, latitude, longitude, "timestamp", "time", md5(CAST(w AS VARCHAR))
  FROM wind_reports w
)
SELECT feed, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) - count(DISTINCT row_hash) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE null_m) AS BIGINT) AS null_measure,
       CAST(count(*) FILTER (WHERE unmapped) AS BIGINT) AS unmapped_measure,
       CAST(count(*) FILTER (WHERE county IS NULL) AS BIGINT) AS null_county,
       CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS null_state,
       CAST(count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS BIGINT) AS null_coordinates,
       CAST(count(*) FILTER (WHERE "timestamp" > TIMESTAMPTZ '2025-05-01 00:00:00+00') AS BIGINT) AS future_rows,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match("time", '[0-9]{4}'), false)) AS BIGINT) AS unknown_time
FROM f GROUP BY feed
