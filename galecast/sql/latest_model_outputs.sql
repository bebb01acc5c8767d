-- Latest successful reply per county and task, with the number of attempts.
WITH t AS (
  SELECT *,
         CASE WHEN json_type(json_extract(ok_json, '$.candidates[0].content.parts[0].text')) = 'VARCHAR'
              THEN json_extract_string(ok_json, '$.candidates[0].content.parts[0].text') END AS text
  FROM (SELECT *, CASE WHEN json_valid(response) THEN response END AS ok_json FROM model_replies)
), s AS (
  SELECT *, CASE WHEN length(status) > 0 OR response IS NULL THEN 'FAILED'
                 WHEN NOT json_valid(response) THEN 'UNREADABLE'
                 WHEN text IS NULL THEN 'EMPTY' ELSE 'OK' END AS reply_status
  FROM t
), a AS (
  SELECT county_fips, county_name, state, task, count(*) AS attempts,
         arg_max(reply_id, (requested_at, reply_id)) FILTER (WHERE reply_status = 'OK') AS reply_id
  FROM s
  WHERE county_fips IS NOT NULL AND county_name IS NOT NULL AND state IS NOT NULL
  GROUP BY ALL
)
SELECT a.county_fips, a.county_name, a.state, a.task, a.reply_id, s.requested_at, s.text,
       CAST(a.attempts AS BIGINT) AS attempts
FROM a JOIN s USING (reply_id)
