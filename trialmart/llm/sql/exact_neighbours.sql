-- DuckDB. The twenty true nearest neighbours of every twentieth embedding, by brute force.
SELECT q.vec_id AS query_id, e.vec_id, list_inner_product(q.embedding::DOUBLE[], e.embedding::DOUBLE[]) AS score
FROM embeddings q JOIN embeddings e ON q.vec_id % 20 = 0 AND e.vec_id != q.vec_id
QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, e.vec_id) <= 20
