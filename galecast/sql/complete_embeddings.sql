-- needs: risk_narrative_prep
-- One searchable row per county with a risk vector.
WITH r AS (
  SELECT county_fips, county_name, state, arg_max(embedding, (created_at, vector_id)) AS v
  FROM profile_vectors WHERE kind = 'risk' GROUP BY ALL
), c AS (
  SELECT county_fips, county_name, state, arg_max(embedding, (created_at, vector_id)) AS v
  FROM profile_vectors WHERE kind = 'context' GROUP BY ALL
)
SELECT r.county_fips, r.county_name, r.state, r.v AS risk_embedding_vector, c.v AS context_embedding_vector,
       coalesce(r.v IS NOT NULL AND len(r.v) = 768 AND c.v IS NOT NULL AND len(c.v) = 768
                AND list_bool_or(list_transform(r.v, lambda x: x <> 0)), false) AS has_valid_embeddings,
       p.risk_summary, p.preliminary_risk_classification, p.total_historical_damage
FROM r
LEFT JOIN c ON r.county_fips = c.county_fips AND r.county_name = c.county_name AND r.state = c.state
LEFT JOIN risk_narrative_prep p ON r.county_fips = p.county_fips AND r.county_name = p.county_name AND r.state = p.state
