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
pairs AS (
  SELECT a.model, a.dim, a.shard_file AS file_a, b.shard_file AS file_b,
         greatest(a.chunk_start, b.chunk_start) AS overlap_start,
         least(a.chunk_start + a.rows_named, b.chunk_start + b.rows_named) - greatest(a.chunk_start, b.chunk_start)
           AS overlap_rows
  FROM valid a JOIN valid b ON a.model = b.model AND a.dim = b.dim AND a.shard_file < b.shard_file
   AND a.chunk_start < b.chunk_start + b.rows_named AND b.chunk_start < a.chunk_start + a.rows_named),
cmp AS (
  SELECT p.file_a, p.file_b,
         count(*) FILTER (WHERE NOT (len(ra.embedding) = len(rb.embedding)
                                     AND NOT len(list_filter(ra.embedding, lambda x: isnan(x))) > 0
                                     AND NOT len(list_filter(rb.embedding, lambda x: isnan(x))) > 0
                                     AND ra.embedding = rb.embedding)) AS n_disagree
  FROM pairs p
  JOIN valid_rows ra ON ra.shard_file = p.file_a
  JOIN valid_rows rb ON rb.shard_file = p.file_b AND rb.position = ra.position
  WHERE ra.position >= p.overlap_start AND ra.position < p.overlap_start + p.overlap_rows
  GROUP BY ALL)
SELECT p.model, p.dim, p.file_a, p.file_b, p.overlap_start, p.overlap_rows, coalesce(c.n_disagree, 0) AS n_disagree
FROM pairs p LEFT JOIN cmp c USING (file_a, file_b)
