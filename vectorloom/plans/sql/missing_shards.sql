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
variants AS (SELECT DISTINCT model, dim FROM valid),
covered AS (
  SELECT DISTINCT model, dim, unnest(range(chunk_start, chunk_start + rows_named)) AS p FROM valid),
uncovered AS (
  SELECT v.model, v.dim, r.range AS p
  FROM variants v CROSS JOIN range((SELECT n FROM prep_n)) r
  WHERE NOT EXISTS (SELECT 1 FROM covered c WHERE c.model = v.model AND c.dim = v.dim AND c.p = r.range)),
islands AS (
  SELECT model, dim, p, p - row_number() OVER (PARTITION BY model, dim ORDER BY p) AS grp FROM uncovered)
SELECT model, dim, min(p) AS gap_start, max(p) AS gap_end, count(*) AS gap_rows
FROM islands GROUP BY model, dim, grp
