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
valid_rows AS (SELECT f.* FROM final f JOIN valid v USING (shard_file)), prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL),
vrows AS (SELECT * FROM valid_rows WHERE model = 'te-large' AND dim = 64),
good AS (
  SELECT position, min(embedding) AS embedding FROM vrows GROUP BY position
  HAVING count(DISTINCT embedding) = 1 AND bool_and(len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0))
SELECT p.position, p._id, p.title, p.text, coalesce(v.embedding, list_transform(range(64), lambda j:
  ('0x' || substr(md5('te-large:' || j || ':' || replace(title, chr(10), ' ') || ' ' || replace(text, chr(10), ' ')), 1, 8))::BIGINT
  / 2147483648.0 - 1)) AS embedding
FROM prep p LEFT JOIN good v USING (position)
