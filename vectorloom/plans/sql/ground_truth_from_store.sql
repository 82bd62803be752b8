WITH parsed AS (
  SELECT shard_file, row_in_shard, embedding,
         regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 2) AS model,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 3) AS INTEGER) AS dim,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 4) AS BIGINT) AS chunk_start,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 5) AS BIGINT) AS rows_named
  FROM shard_vectors WHERE regexp_matches(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$') AND shard_file NOT LIKE '%.tmp'),
files AS (SELECT shard_file FROM parsed GROUP BY shard_file, rows_named, dim
          HAVING count(*) = rows_named AND count(*) FILTER (WHERE coalesce(len(embedding), 0) <> dim) = 0),
times AS (SELECT path AS shard_file, max(modified_at) AS write_time FROM shard_files GROUP BY path),
merged AS (
  SELECT p.model, p.dim, p.chunk_start + p.row_in_shard AS position, p.embedding,
         row_number() OVER (PARTITION BY p.model, p.dim, p.chunk_start + p.row_in_shard
                            ORDER BY t.write_time DESC NULLS LAST, p.shard_file DESC) AS rk
  FROM parsed p JOIN files USING (shard_file) LEFT JOIN times t USING (shard_file)
  QUALIFY rk = 1), base AS (SELECT position, embedding FROM merged WHERE model = 'te-large' AND dim = 64 AND len(embedding) = 64 AND NOT len(list_filter(embedding, lambda x: isnan(x))) > 0),
tsize AS (SELECT ceil(0.01 * n)::BIGINT AS t FROM (SELECT count(*) AS n FROM base)),
ranked AS (SELECT position AS id, embedding, rank() OVER (ORDER BY md5('42:' || position), position) - 1 AS rk FROM base),
sp AS (SELECT *, rk < (SELECT t FROM tsize) AS is_test, rk - (SELECT t FROM tsize) AS train_pos FROM ranked),
d AS (
  SELECT q.id AS query_id, q.rk AS qpos, n.id AS neighbor_id, n.train_pos AS neighbor_pos, CASE WHEN list_dot_product(q.embedding, q.embedding) = 0 OR list_dot_product(n.embedding, n.embedding) = 0 THEN 1.0 ELSE least(2, greatest(0, 1 - list_dot_product(q.embedding, n.embedding) / (sqrt(list_dot_product(q.embedding, q.embedding)) * sqrt(list_dot_product(n.embedding, n.embedding))))) END AS distance
  FROM sp q JOIN sp n ON q.is_test AND NOT n.is_test),
nn AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS rank FROM d
  QUALIFY rank <= 100)
SELECT query_id AS query_position, rank, neighbor_id AS neighbor_position, distance FROM nn
