-- needs: reply_texts
-- Yes/no replies as booleans by a strict true/false match.
SELECT reply_id, task, county_fips, county_name, state, requested_at,
       CASE lower(regexp_replace(text, '^\s+|\s+$', '', 'g')) WHEN 'true' THEN true WHEN 'false' THEN false END AS answer
FROM reply_texts
WHERE task IN ('abnormal_activity', 'customer_alert', 'increasing_risk')
