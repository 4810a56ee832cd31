SELECT
    q.vec_id AS query_id,
    CAST(row_number() OVER (PARTITION BY q.vec_id ORDER BY distance, e.vec_id) AS INTEGER) AS rank,
    e.vec_id,
    distance
FROM embeddings q, embeddings e, LATERAL (
    SELECT CAST(len(list_filter(
        list_zip(q.embedding, e.embedding),
        lambda pair: coalesce(pair[1] > 0, false) <> coalesce(pair[2] > 0, false)
    )) AS INTEGER) AS distance
)
WHERE q.vec_id % 100 = 0 AND q.embedding IS NOT NULL AND e.embedding IS NOT NULL
QUALIFY rank <= 10
