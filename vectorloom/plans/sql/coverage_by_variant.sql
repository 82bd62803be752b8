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
valid_rows AS (SELECT f.* FROM final f JOIN valid v USING (shard_file)), prep_n AS (SELECT count(*) AS n FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL),
variants AS (SELECT DISTINCT model, dim FROM final),
per_variant AS (
  SELECT model, dim, count(*) FILTER (WHERE n_found = rows_named AND n_bad = 0) AS n_files,
         coalesce(sum(n_found) FILTER (WHERE n_found = rows_named AND n_bad = 0), 0)::BIGINT AS n_vector_rows,
         count(*) FILTER (WHERE NOT (n_found = rows_named AND n_bad = 0)) AS n_invalid_files
  FROM files GROUP BY model, dim),
held AS (SELECT model, dim, position, count(DISTINCT shard_file) AS holders FROM valid_rows GROUP BY ALL),
per_pos AS (
  SELECT model, dim,
         count(*) FILTER (WHERE position >= 0 AND position < (SELECT n FROM prep_n)) AS n_covered,
         count(*) FILTER (WHERE holders >= 2) AS n_multi,
         count(*) FILTER (WHERE position >= (SELECT n FROM prep_n)) AS n_beyond
  FROM held GROUP BY model, dim)
SELECT v.model, v.dim, coalesce(f.n_files, 0) AS n_files, coalesce(f.n_vector_rows, 0)::BIGINT AS n_vector_rows,
       coalesce(p.n_covered, 0) AS n_covered, coalesce(p.n_multi, 0) AS n_multi,
       ((SELECT n FROM prep_n) - coalesce(p.n_covered, 0))::BIGINT AS n_missing,
       coalesce(p.n_beyond, 0) AS n_beyond, coalesce(f.n_invalid_files, 0) AS n_invalid_files
FROM variants v LEFT JOIN per_variant f USING (model, dim) LEFT JOIN per_pos p USING (model, dim)
