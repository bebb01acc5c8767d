-- needs: corrected_storm_events, load_report_feeds
-- The ten past event narratives that best match each comment of a recent severe report, by BM25.
WITH q AS (
  SELECT DISTINCT comments AS comment FROM load_report_feeds
  WHERE severity_category = 'SEVERE' AND comments IS NOT NULL
    AND "timestamp" > TIMESTAMPTZ '2025-05-01 00:00:00+00' - INTERVAL 721 HOUR
), qw AS (
  SELECT DISTINCT comment, lower(unnest(regexp_extract_all(comment, '[\p{L}\p{Nd}]+'))) AS word FROM q
), d AS (
  SELECT event_narrative AS narrative, count(*) AS events,
         avg(coalesce(damage_property, 0) + coalesce(damage_crops, 0)) AS average_damage,
         regexp_extract_all(event_narrative, '[\p{L}\p{Nd}]+') AS words
  FROM corrected_storm_events WHERE event_narrative IS NOT NULL GROUP BY event_narrative
), size AS (
  SELECT count(*) AS total, avg(len(words)) AS mean_length FROM d
), f AS (
  SELECT narrative, len(words) AS length, word, count(*) AS times
  FROM (SELECT narrative, words, lower(unnest(words)) AS word FROM d) GROUP BY ALL
), n AS (
  SELECT word, count(*) AS holding FROM f GROUP BY word
), s AS (
  SELECT comment, narrative, sum(ln(1 + (total - holding + 0.5) / (holding + 0.5)) * 2.2 * times
                                 / (times + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
  FROM qw JOIN f USING (word) JOIN n USING (word), size GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY comment ORDER BY round(score, 6) DESC, narrative) AS rank FROM s WHERE score > 0
)
SELECT comment, rank, narrative, score, events, average_damage FROM r JOIN d USING (narrative) WHERE rank <= 10
