-- needs: historical_risk_master, event_reports_master
-- Recent reports per state that find their county in the history, exactly and loosely.
WITH r AS (SELECT county, state FROM event_reports_master WHERE hours_since_report <= 720),
     n AS (SELECT DISTINCT county_name, state FROM historical_risk_master),
     l AS (SELECT DISTINCT upper(trim(county_name)) AS cn, upper(trim(state)) AS st FROM historical_risk_master)
SELECT r.state, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM n WHERE n.county_name = r.county AND n.state = r.state)) AS BIGINT)
         AS exact_matches,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM l WHERE l.cn = upper(trim(r.county)) AND l.st = upper(trim(r.state)))) AS BIGINT)
         AS loose_matches,
       CAST(count(*) FILTER (WHERE r.county IS NULL) AS BIGINT) AS null_county,
       CAST(count(*) - count(*) FILTER (WHERE EXISTS (SELECT 1 FROM l WHERE l.cn = upper(trim(r.county)) AND l.st = upper(trim(r.state)))) AS BIGINT)
         AS unmatched
FROM r GROUP BY r.state
