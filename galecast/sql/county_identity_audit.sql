-- County names spelled several ways, and codes shared by several counties, per state.
WITH e AS (
  SELECT state, cz_name, cz_fips_code, upper(trim(cz_name)) AS norm_name
  FROM storm_events WHERE shard_year BETWEEN 1950 AND 2025 AND cz_fips_code IS NOT NULL
), n AS (
  SELECT state, norm_name, CAST(count(DISTINCT cz_name) AS BIGINT) AS spellings,
         CAST(count(DISTINCT cz_fips_code) AS BIGINT) AS codes, CAST(count(*) AS BIGINT) AS events
  FROM e GROUP BY ALL
), c AS (SELECT DISTINCT state, norm_name, cz_fips_code FROM e),
s AS (
  SELECT a.state, a.norm_name, CAST(count(DISTINCT b.norm_name) AS BIGINT) AS shared_code_names
  FROM c a JOIN c b ON a.state = b.state AND a.cz_fips_code = b.cz_fips_code AND a.norm_name <> b.norm_name
  GROUP BY ALL
)
SELECT n.state, n.norm_name, spellings, codes, coalesce(shared_code_names, 0) AS shared_code_names, events
FROM n LEFT JOIN s USING (state, norm_name)
WHERE spellings > 1 OR codes > 1 OR coalesce(shared_code_names, 0) > 0
