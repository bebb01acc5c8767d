-- Event ids delivered in more than one distinct version.
WITH d AS (SELECT DISTINCT * FROM storm_events)
SELECT d.event_id, CAST(count(*) AS BIGINT) AS versions, any_value(n.deliveries) AS deliveries,
       CAST(count(DISTINCT shard_year) AS BIGINT) AS shards,
       min(damage_property) AS min_damage_property, max(damage_property) AS max_damage_property,
       count(DISTINCT (cz_fips_code, cz_name, state)) = 1 AS same_county
FROM d JOIN (SELECT event_id, CAST(count(*) AS BIGINT) AS deliveries FROM storm_events GROUP BY event_id) n
  ON d.event_id IS NOT DISTINCT FROM n.event_id
GROUP BY d.event_id
HAVING count(*) >= 2
