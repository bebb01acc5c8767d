-- needs: load_report_feeds
-- Reports with storm-chain flag, one-degree density, age and build time.
WITH w AS (
  SELECT *,
         lag("timestamp") OVER (PARTITION BY state, report_date
                                ORDER BY "timestamp" NULLS FIRST, report_type NULLS FIRST, location NULLS FIRST,
                                         latitude NULLS FIRST, longitude NULLS FIRST, comments NULLS FIRST,
                                         county NULLS FIRST, report_hour_utc NULLS FIRST,
                                         report_point NULLS FIRST, severity_measure NULLS FIRST)
           AS previous_event_time,
         CAST(count(*) OVER (PARTITION BY state, report_date, round(latitude), round(longitude)) AS BIGINT)
           AS local_event_density
  FROM load_report_feeds
)
SELECT report_type, "timestamp", report_date, report_hour_utc, severity_measure, severity_unit, location, county,
       state, latitude, longitude, comments, report_point, from_social_media, has_photo_evidence,
       severity_category, report_quality_score, previous_event_time, local_event_density,
       coalesce(trunc((epoch_us("timestamp") - epoch_us(previous_event_time)) / 3600000000.0) <= 6, false)
         AS part_of_storm_system,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2025-05-01 00:00:00+00') - epoch_us("timestamp")) / 3600000000.0) AS BIGINT)
         AS hours_since_report,
       TIMESTAMPTZ '2025-05-01 00:00:00+00' AS last_updated_timestamp
FROM w
