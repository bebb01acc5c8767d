-- needs: load_report_feeds
-- Daily report counts per state and report type.
SELECT state, report_date, report_type,
       CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE severity_category = 'SEVERE') AS BIGINT) AS severe,
       CAST(count(*) FILTER (WHERE severity_category = 'MODERATE') AS BIGINT) AS moderate,
       CAST(count(*) FILTER (WHERE from_social_media) AS BIGINT) AS social,
       max(severity_measure) AS max_measure
FROM load_report_feeds
GROUP BY ALL
