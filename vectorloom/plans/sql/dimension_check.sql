WITH parsed AS (
  SELECT shard_file, row_in_shard, embedding,
         regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 1) AS root,
         regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 2) AS model,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 3) AS INTEGER) AS dim,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 4) AS BIGINT) AS chunk_start,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 5) AS BIGINT) AS rows_named,
         shard_file LIKE '%.tmp' AS is_tmp
  FROM shard_vectors WHERE regexp_matches(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$')),
final AS (SELECT *, chunk_start + row_in_shard AS position FROM parsed WHERE NOT is_tmp)
SELECT shard_file, dim, count(*) AS n_vectors,
       count(*) FILTER (WHERE coalesce(len(embedding), 0) <> dim) AS n_bad,
       min(coalesce(len(embedding), 0))::INT AS min_len, max(coalesce(len(embedding), 0))::INT AS max_len
FROM final GROUP BY shard_file, dim
HAVING count(*) FILTER (WHERE coalesce(len(embedding), 0) <> dim) > 0
