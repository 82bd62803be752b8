WITH parsed AS (
  SELECT shard_file, row_in_shard, embedding,
         regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 1) AS root,
         regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 2) AS model,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 3) AS INTEGER) AS dim,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 4) AS BIGINT) AS chunk_start,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 5) AS BIGINT) AS rows_named,
         shard_file LIKE '%.tmp' AS is_tmp
  FROM shard_vectors WHERE regexp_matches(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$')),
final AS (SELECT *, chunk_start + row_in_shard AS position FROM parsed WHERE NOT is_tmp), prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL),
vec AS (SELECT * FROM final WHERE model = 'te-large' AND dim = 64),
per_pos AS (
  SELECT position, count(*) AS n_vectors,
         count(DISTINCT CASE WHEN NOT len(list_filter(embedding, lambda x: isnan(x))) > 0 THEN embedding END)
           + count(*) FILTER (WHERE len(list_filter(embedding, lambda x: isnan(x))) > 0) AS n_distinct,
         bool_or(coalesce(len(embedding), 0) <> 64) AS bad_len
  FROM vec GROUP BY position),
joined AS (
  SELECT coalesce(p.position, v.position) AS position, p.position IS NOT NULL AS has_text, v.n_vectors, v.n_distinct,
         v.bad_len
  FROM prep p FULL OUTER JOIN per_pos v ON p.position = v.position)
SELECT position,
       CASE WHEN n_vectors IS NULL THEN 'no_vector' WHEN NOT has_text THEN 'no_text'
            WHEN n_distinct >= 2 THEN 'conflict' WHEN bad_len THEN 'bad_length' END AS issue,
       coalesce(n_vectors, 0) AS n_vectors
FROM joined
WHERE n_vectors IS NULL OR NOT has_text OR n_distinct >= 2 OR bad_len
