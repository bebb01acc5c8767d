-- One row per storm event with repeats and corrections resolved; events without a county code are left out.
WITH c AS (
  SELECT * REPLACE (upper(trim(cz_name)) AS cz_name, upper(trim(event_type)) AS event_type)
  FROM storm_events WHERE shard_year BETWEEN 1950 AND 2025
), v AS (
  SELECT DISTINCT * FROM c WHERE cz_fips_code IS NOT NULL
), r AS (
  SELECT *, count(*) OVER (PARTITION BY event_id) AS versions,
         row_number() OVER (PARTITION BY event_id ORDER BY shard_year DESC, damage_property DESC NULLS LAST,
           damage_crops DESC NULLS LAST, state_fips_code NULLS FIRST, state NULLS FIRST, cz_fips_code NULLS FIRST,
           cz_name NULLS FIRST, event_type NULLS FIRST, event_begin_time NULLS FIRST, event_end_time NULLS FIRST,
           deaths_direct NULLS FIRST, deaths_indirect NULLS FIRST, injuries_direct NULLS FIRST,
           injuries_indirect NULLS FIRST, magnitude NULLS FIRST, tor_f_scale NULLS FIRST,
           event_narrative NULLS FIRST) AS place
  FROM v
), d AS (
  SELECT event_id, count(*) AS deliveries FROM c GROUP BY event_id
)
SELECT r.* EXCLUDE (place), d.deliveries FROM r JOIN d USING (event_id) WHERE place = 1
