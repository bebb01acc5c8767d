-- needs: enriched_location_master
-- Active counties per state and suggested priority.
SELECT state,
       CASE WHEN current_severe_threats >= 5 THEN 'CRITICAL' WHEN current_severe_threats >= 2 THEN 'HIGH'
            WHEN current_activity_level >= 10 THEN 'MEDIUM' ELSE 'LOW' END AS suggested_priority,
       CAST(count(*) AS BIGINT) AS counties, CAST(sum(current_activity_level) AS BIGINT) AS reports,
       CAST(sum(current_severe_threats) AS BIGINT) AS severe, max(worst_case_event) AS max_worst_case
FROM enriched_location_master WHERE current_activity_level > 0
GROUP BY ALL
