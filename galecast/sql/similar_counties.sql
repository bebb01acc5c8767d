-- needs: complete_embeddings
-- Nearest counties by risk-vector cosine distance for each search request, self dropped after ranking.
WITH b AS (SELECT * FROM complete_embeddings WHERE has_valid_embeddings),
q AS (
  SELECT r.request_id, b.county_fips AS qf, b.county_name AS qn, b.state AS qs, b.risk_embedding_vector AS qv
  FROM search_requests r JOIN b ON r.county_fips = b.county_fips AND r.county_name = b.county_name AND r.state = b.state
), hits AS (
  SELECT q.*, b.county_fips, b.county_name, b.state, b.preliminary_risk_classification, b.risk_summary,
         1 - list_cosine_similarity(q.qv, b.risk_embedding_vector) AS distance
  FROM q, b
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 9), county_fips, county_name, state) AS rank
  FROM hits
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, qn AS query_county_name, qs AS query_state,
       county_fips AS similar_county_fips, county_name AS similar_county_name, state AS similar_county_state,
       1 - distance AS similarity_score, preliminary_risk_classification AS similar_risk_class,
       risk_summary AS similar_risk_summary
FROM ranked
WHERE rank <= 10 AND NOT (county_fips = qf AND county_name = qn AND state = qs)
