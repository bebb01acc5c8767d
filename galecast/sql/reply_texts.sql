-- Text and status of every stored model reply.
WITH t AS (
  SELECT *, CASE WHEN json_valid(response) THEN response END AS j FROM model_replies
), x AS (
  SELECT *, CASE WHEN json_type(json_extract(j, '$.candidates[0].content.parts[0].text')) = 'VARCHAR'
                 THEN json_extract_string(j, '$.candidates[0].content.parts[0].text') END AS text
  FROM t
)
SELECT reply_id, task, county_fips, county_name, state, requested_at, text,
       CASE WHEN length(status) > 0 OR response IS NULL THEN 'FAILED' WHEN j IS NULL THEN 'UNREADABLE'
            WHEN text IS NULL THEN 'EMPTY' ELSE 'OK' END AS reply_status
FROM x
