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
  QUALIFY rk = 1),
big AS (SELECT position, embedding FROM merged WHERE model = 'te-large' AND dim = 64 AND len(embedding) = 64
        AND NOT len(list_filter(embedding, lambda x: isnan(x))) > 0),
small AS (SELECT position, embedding FROM merged WHERE model = 'te-large' AND dim = 32 AND len(embedding) = 32
          AND NOT len(list_filter(embedding, lambda x: isnan(x))) > 0),
both_pos AS (SELECT position FROM big JOIN small USING (position)),
ranked AS (SELECT position, rank() OVER (ORDER BY md5('42:' || position), position) - 1 AS rk FROM both_pos),
sp AS (SELECT position, rk < 100 AS is_test FROM ranked),
d64 AS (
  SELECT q.position AS qp, n.position AS np, CASE WHEN list_dot_product(bq.embedding, bq.embedding) = 0 OR list_dot_product(bn.embedding, bn.embedding) = 0 THEN 1.0 ELSE least(2, greatest(0, 1 - list_dot_product(bq.embedding, bn.embedding) / (sqrt(list_dot_product(bq.embedding, bq.embedding)) * sqrt(list_dot_product(bn.embedding, bn.embedding))))) END AS distance
  FROM sp q JOIN sp n ON q.is_test AND NOT n.is_test JOIN big bq ON bq.position = q.position JOIN big bn ON bn.position = n.position),
d32 AS (
  SELECT q.position AS qp, n.position AS np, CASE WHEN list_dot_product(sq.embedding, sq.embedding) = 0 OR list_dot_product(sn.embedding, sn.embedding) = 0 THEN 1.0 ELSE least(2, greatest(0, 1 - list_dot_product(sq.embedding, sn.embedding) / (sqrt(list_dot_product(sq.embedding, sq.embedding)) * sqrt(list_dot_product(sn.embedding, sn.embedding))))) END AS distance
  FROM sp q JOIN sp n ON q.is_test AND NOT n.is_test JOIN small sq ON sq.position = q.position JOIN small sn ON sn.position = n.position),
t64 AS (SELECT qp, np, row_number() OVER (PARTITION BY qp ORDER BY distance, np) AS rank FROM d64 QUALIFY rank <= 10),
t32 AS (SELECT qp, np, row_number() OVER (PARTITION BY qp ORDER BY distance, np) AS rank FROM d32 QUALIFY rank <= 10)
SELECT q.position AS query_position,
       (SELECT count(*) FROM t64 JOIN t32 ON t64.qp = t32.qp AND t64.np = t32.np WHERE t64.qp = q.position) / 10.0 AS recall,
       coalesce((SELECT a.np FROM t64 a WHERE a.qp = q.position AND a.rank = 1)
                = (SELECT b.np FROM t32 b WHERE b.qp = q.position AND b.rank = 1), false) AS top1_agrees
FROM sp q WHERE q.is_test
