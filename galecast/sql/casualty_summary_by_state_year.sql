-- Deaths, injuries and casualty-causing events per state and year.
SELECT state, CAST(year(event_begin_time) AS INTEGER) AS event_year,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE coalesce(deaths_direct, 0) + coalesce(deaths_indirect, 0)
                                 + coalesce(injuries_direct, 0) + coalesce(injuries_indirect, 0) > 0) AS BIGINT)
         AS casualty_events,
       CAST(sum(coalesce(deaths_direct, 0) + coalesce(deaths_indirect, 0)) AS BIGINT) AS deaths,
       CAST(sum(coalesce(injuries_direct, 0) + coalesce(injuries_indirect, 0)) AS BIGINT) AS injuries
FROM storm_events
WHERE shard_year BETWEEN 1950 AND 2025
GROUP BY ALL
