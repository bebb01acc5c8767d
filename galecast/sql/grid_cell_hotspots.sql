-- needs: event_reports_master
-- The 20 busiest one-degree cells of the last 720 hours.
SELECT CAST(row_number() OVER (ORDER BY reports DESC, severe DESC, cell_lat, cell_lon) AS INTEGER) AS rank, *
FROM (
  SELECT CAST(round(latitude) AS INTEGER) AS cell_lat, CAST(round(longitude) AS INTEGER) AS cell_lon,
         CAST(count(*) AS BIGINT) AS reports,
         CAST(count(*) FILTER (WHERE severity_category = 'SEVERE') AS BIGINT) AS severe,
         CAST(count(DISTINCT state) AS BIGINT) AS states
  FROM event_reports_master
  WHERE hours_since_report <= 720 AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY ALL
)
QUALIFY rank <= 20
