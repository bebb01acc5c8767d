-- Per vector kind: missing, wrong-width, zero, off-unit and superseded vectors.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY kind, county_fips, county_name, state
                               ORDER BY created_at DESC, vector_id DESC) AS rn,
         CASE WHEN len(embedding) = 768 THEN sqrt(list_sum(list_transform(embedding, lambda x: x * x))) END AS norm,
         CASE WHEN len(embedding) = 768 THEN list_bool_and(list_transform(embedding, lambda x: x = 0)) END AS all_zero
  FROM profile_vectors
)
SELECT kind, CAST(count(*) AS BIGINT) AS vectors,
       CAST(count(*) FILTER (WHERE embedding IS NULL) AS BIGINT) AS null_vectors,
       CAST(count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) <> 768) AS BIGINT) AS wrong_width,
       CAST(count(*) FILTER (WHERE all_zero) AS BIGINT) AS zero_vectors,
       CAST(count(*) FILTER (WHERE NOT all_zero AND (norm < 0.99 OR norm > 1.01)) AS BIGINT) AS off_unit,
       CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS superseded,
       CAST(count(DISTINCT (county_fips, county_name, state)) AS BIGINT) AS counties
FROM v GROUP BY kind
