-- The three report feeds in one standard layout.
WITH u AS (
  SELECT 'HAIL' AS report_type, "timestamp", "time", size / 100.0 AS severity_measure, 'inches' AS severity_unit,
         location, county, state, latitude, longitude, comments, report_point,
         ['PHOTO'] AS words
  FROM hail_reports
  UNION ALL
  SELECT 'TORNADO', "timestamp", "time",
         CASE WHEN upper(f_scale) IN ('EF0', 'EF-0', 'F0') THEN 1.0
              WHEN upper(f_scale) IN ('EF1', 'EF-1', 'F1') THEN 2.0
              WHEN upper(f_scale) IN ('EF2', 'EF-2', 'F2') THEN 3.0
              WHEN upper(f_scale) IN ('EF3', 'EF-3', 'F3') THEN 4.0
              WHEN upper(f_scale) IN ('EF4', 'EF-4', 'F4') THEN 5.0
              WHEN upper(f_scale) IN ('EF5', 'EF-5', 'F5') THEN 6.0
              ELSE 0.0 END,
         'f_scale', location, county, state, latitude, longitude, comments, report_point,
         ['PHOTO', 'VIDEO']
  FROM tornado_reports WHERE f_scale IS NOT NULL
  UNION ALL
  SELECT 'WIND', "timestamp", "time", CAST(coalesce(speed, 0) AS DOUBLE), 'mph',
         location, county, state, latitude, longitude, comments, report_point,
         ['MEASURED', 'ASOS']
  FROM wind_reports
), f AS (
  SELECT *,
         coalesce(contains(upper(comments), 'SOCIAL MEDIA'), false) AS from_social_media,
         coalesce(len(list_filter(words, lambda w: contains(upper(comments), w))) > 0, false) AS has_photo_evidence
  FROM u
)
SELECT report_type, "timestamp",
       CAST(DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS DATE) AS report_date,
       "time" AS report_hour_utc, severity_measure, severity_unit, location, county, state, latitude, longitude,
       comments, report_point, from_social_media, has_photo_evidence,
       CASE report_type
         WHEN 'HAIL' THEN CASE WHEN severity_measure >= 2.0 THEN 'SEVERE' WHEN severity_measure >= 1.0 THEN 'MODERATE' ELSE 'MINOR' END
         WHEN 'TORNADO' THEN CASE WHEN severity_measure >= 3 THEN 'SEVERE' WHEN severity_measure >= 1 THEN 'MODERATE' ELSE 'MINOR' END
         WHEN 'WIND' THEN CASE WHEN severity_measure >= 75 THEN 'SEVERE' WHEN severity_measure >= 58 THEN 'MODERATE' ELSE 'MINOR' END
       END AS severity_category,
       CAST((CASE WHEN from_social_media THEN 1 ELSE 2 END) + (CASE WHEN has_photo_evidence THEN 2 ELSE 0 END) AS INTEGER)
         AS report_quality_score
FROM f
