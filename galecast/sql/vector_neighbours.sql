-- Exact top-10 cosine neighbours of every stored vector among all the others.
WITH v AS (
  SELECT row_number() OVER () AS rid, vec_id, label, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0 AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
), p AS (
  SELECT a.rid, a.vec_id, b.rid AS brid, b.vec_id AS neighbour_id, list_cosine_similarity(a.e, b.e) AS similarity,
         a.label = b.label AS same_label
  FROM v a JOIN v b ON a.rid <> b.rid AND len(a.e) = len(b.e)
)
SELECT vec_id, CAST(row_number() OVER (PARTITION BY rid ORDER BY round(similarity, 9) DESC, neighbour_id, brid) AS INTEGER) AS rank,
       neighbour_id, similarity, same_label
FROM p
QUALIFY rank <= 10
