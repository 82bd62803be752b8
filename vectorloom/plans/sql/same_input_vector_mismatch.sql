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
inputs AS (SELECT position, md5(replace(title, chr(10), ' ') || ' ' || replace(text, chr(10), ' ')) AS input_md5
           FROM prep),
rows AS (SELECT r.model, r.dim, r.position, r.embedding, i.input_md5 FROM valid_rows r JOIN inputs i USING (position)),
per_input AS (
  SELECT model, dim, input_md5, count(DISTINCT position) AS n_positions,
         count(DISTINCT CASE WHEN NOT len(list_filter(embedding, lambda x: isnan(x))) > 0 THEN embedding END)
           + count(*) FILTER (WHERE len(list_filter(embedding, lambda x: isnan(x))) > 0) AS n_distinct_vectors
  FROM rows GROUP BY ALL),
dvec AS (SELECT DISTINCT model, dim, input_md5, embedding FROM rows WHERE NOT len(list_filter(embedding, lambda x: isnan(x))) > 0),
dist AS (
  SELECT a.model, a.dim, a.input_md5,
         max(CASE WHEN list_dot_product(a.embedding, a.embedding) = 0 OR list_dot_product(b.embedding, b.embedding) = 0
                  THEN 1.0
                  ELSE least(2, greatest(0, 1 - list_dot_product(a.embedding, b.embedding)
                       / (sqrt(list_dot_product(a.embedding, a.embedding)) * sqrt(list_dot_product(b.embedding, b.embedding)))))
             END) AS max_distance
  FROM dvec a JOIN dvec b ON a.model = b.model AND a.dim = b.dim AND a.input_md5 = b.input_md5
   AND a.embedding < b.embedding
  GROUP BY ALL)
SELECT p.model, p.dim, p.input_md5, p.n_positions, p.n_distinct_vectors, d.max_distance
FROM per_input p LEFT JOIN dist d USING (model, dim, input_md5)
WHERE p.n_distinct_vectors >= 2
