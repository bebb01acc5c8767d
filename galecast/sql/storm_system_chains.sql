-- needs: load_report_feeds
-- Chains of reports per state and day whose gaps stay under seven hours.
WITH o AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY state, report_date ORDER BY "timestamp") AS prev
  FROM load_report_feeds WHERE state IS NOT NULL
), c AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR (epoch_us("timestamp") - epoch_us(prev)) >= 25200000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY state, report_date ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS chain
  FROM o
)
SELECT state, report_date, min("timestamp") AS chain_start, max("timestamp") AS chain_end,
       CAST(count(*) AS BIGINT) AS reports,
       string_agg(DISTINCT report_type, ', ' ORDER BY report_type) AS report_types,
       CAST(count(*) FILTER (WHERE severity_category = 'SEVERE') AS BIGINT) AS severe
FROM c
GROUP BY state, report_date, chain
