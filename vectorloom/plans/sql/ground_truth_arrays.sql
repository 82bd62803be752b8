WITH base AS (SELECT * FROM published_vectors),
tsize AS (SELECT ceil(0.01 * n)::BIGINT AS t FROM (SELECT count(*) AS n FROM base)),
ranked AS (SELECT row_pos AS id, embedding, rank() OVER (ORDER BY md5('42:' || row_pos), row_pos) - 1 AS rk FROM base),
sp AS (SELECT *, rk < (SELECT t FROM tsize) AS is_test, rk - (SELECT t FROM tsize) AS train_pos FROM ranked),
d AS (
  SELECT q.id AS query_id, q.rk AS qpos, n.id AS neighbor_id, n.train_pos AS neighbor_pos, CASE WHEN list_dot_product(q.embedding, q.embedding) = 0 OR list_dot_product(n.embedding, n.embedding) = 0 THEN 1.0 ELSE least(2, greatest(0, 1 - list_dot_product(q.embedding, n.embedding) / (sqrt(list_dot_product(q.embedding, q.embedding)) * sqrt(list_dot_product(n.embedding, n.embedding))))) END AS distance
  FROM sp q JOIN sp n ON q.is_test AND NOT n.is_test),
nn AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS rank FROM d
  QUALIFY rank <= 100)
SELECT qpos AS pos, query_id, list(neighbor_pos ORDER BY rank) AS neighbors, list(neighbor_id ORDER BY rank) AS neighbor_ids,
       list(distance ORDER BY rank) AS distances
FROM nn GROUP BY qpos, query_id
