-- The 100 costliest distinct events of the scanned history.
SELECT CAST(row_number() OVER (ORDER BY damage DESC, event_id, damage_property DESC NULLS LAST,
                               cz_fips_code, cz_name, state, event_type, event_begin_time) AS INTEGER) AS rank,
       event_id, cz_fips_code, cz_name, state, event_type, event_begin_time, damage
FROM (SELECT DISTINCT *, coalesce(damage_property, 0) + coalesce(damage_crops, 0) AS damage
      FROM storm_events WHERE shard_year BETWEEN 1950 AND 2025 AND cz_fips_code IS NOT NULL)
QUALIFY rank <= 100
