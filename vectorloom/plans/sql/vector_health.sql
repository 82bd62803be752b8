WITH parsed AS (
  SELECT shard_file, row_in_shard, embedding,
         regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 1) AS root,
         regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 2) AS model,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 3) AS INTEGER) AS dim,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 4) AS BIGINT) AS chunk_start,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 5) AS BIGINT) AS rows_named,
         shard_file LIKE '%.tmp' AS is_tmp
  FROM shard_vectors WHERE regexp_matches(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$')),
final AS (SELECT *, chunk_start + row_in_shard AS position FROM parsed WHERE NOT is_tmp),
normed AS (
  SELECT model, dim, embedding, len(list_filter(embedding, lambda x: isnan(x))) > 0 AS has_nan,
         len(embedding) > 0 AND len(list_filter(embedding, lambda x: x <> 0 OR isnan(x))) = 0 AS is_zero,
         sqrt(list_sum(list_transform(embedding, lambda x: x * x))) AS norm
  FROM final)
SELECT model, dim, count(*) AS n_vectors, count(*) FILTER (WHERE is_zero) AS n_zero,
       count(*) FILTER (WHERE has_nan) AS n_nan,
       count(*) FILTER (WHERE coalesce(len(embedding), 0) <> dim) AS n_wrong_len,
       min(norm) FILTER (WHERE NOT has_nan) AS min_norm, max(norm) FILTER (WHERE NOT has_nan) AS max_norm,
       avg(norm) FILTER (WHERE NOT has_nan) AS mean_norm
FROM normed GROUP BY model, dim
