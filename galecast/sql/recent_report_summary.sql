-- needs: event_reports_master
-- Per county and state, counts and signals of the last 720 hours of reports.
SELECT county, state,
       CAST(count(*) AS BIGINT) AS preliminary_report_count_30d,
       CAST(count(DISTINCT report_type) AS BIGINT) AS active_threat_types,
       CAST(count(*) FILTER (WHERE severity_category = 'SEVERE') AS BIGINT) AS severe_reports_30d,
       CAST(count(*) FILTER (WHERE severity_category = 'MODERATE') AS BIGINT) AS moderate_reports_30d,
       avg(report_quality_score) AS avg_report_quality,
       CAST(count(*) FILTER (WHERE from_social_media) AS BIGINT) AS social_media_reports,
       CAST(count(*) FILTER (WHERE part_of_storm_system) AS BIGINT) AS system_events_count,
       max(local_event_density) AS max_event_clustering,
       max("timestamp") AS last_report_timestamp,
       min(hours_since_report) AS hours_since_last_report
FROM event_reports_master
WHERE hours_since_report <= 720
GROUP BY county, state
