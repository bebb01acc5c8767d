-- needs: complete_embeddings
-- Exact ten nearest other counties for every valid county.
WITH b AS (SELECT * FROM complete_embeddings WHERE has_valid_embeddings),
p AS (
  SELECT a.county_fips, a.county_name, a.state, c.county_fips AS neighbour_fips, c.county_name AS neighbour_name,
         c.state AS neighbour_state, list_cosine_similarity(a.risk_embedding_vector, c.risk_embedding_vector) AS similarity
  FROM b a, b c
  WHERE NOT (a.county_fips = c.county_fips AND a.county_name = c.county_name AND a.state = c.state)
)
SELECT county_fips, county_name, state,
       CAST(row_number() OVER (PARTITION BY county_fips, county_name, state
                               ORDER BY round(similarity, 9) DESC, neighbour_fips, neighbour_name, neighbour_state) AS INTEGER) AS rank,
       neighbour_fips, neighbour_name, neighbour_state, similarity
FROM p
QUALIFY rank <= 10
