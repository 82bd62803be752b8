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
files AS (
  SELECT shard_file, model, dim, chunk_start, rows_named, count(*) AS n_found,
         count(*) FILTER (WHERE coalesce(len(embedding), 0) <> dim) AS n_bad
  FROM final GROUP BY ALL),
valid AS (SELECT * FROM files WHERE n_found = rows_named AND n_bad = 0),
valid_rows AS (SELECT f.* FROM final f JOIN valid v USING (shard_file)),
times AS (SELECT path AS shard_file, max(modified_at) AS write_time FROM shard_files GROUP BY path),
ranked AS (
  SELECT r.model, r.dim, r.position, r.shard_file, r.embedding,
         row_number() OVER (PARTITION BY r.model, r.dim, r.position
                            ORDER BY t.write_time DESC NULLS LAST, r.shard_file DESC) AS rk
  FROM valid_rows r LEFT JOIN times t USING (shard_file))
SELECT model, dim, position, shard_file, embedding FROM ranked WHERE rk = 1
