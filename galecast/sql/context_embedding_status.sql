-- Stored context vectors flagged as missing, of the wrong width, or fine.
SELECT vector_id, county_fips, county_name, state, created_at, CAST(len(embedding) AS INTEGER) AS dims,
       CASE WHEN embedding IS NULL THEN 'FAILED' WHEN len(embedding) <> 768 THEN 'INVALID_DIMENSION' ELSE 'SUCCESS' END
         AS embedding_status
FROM profile_vectors WHERE kind = 'context'
