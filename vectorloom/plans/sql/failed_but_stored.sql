WITH r AS (SELECT DISTINCT ON (report_file) * FROM progress_reports ORDER BY report_file),
e AS (
  SELECT report_file, embedding_dimension AS dim, 'successful' AS list,
         unnest(range(coalesce(len(successful_chunks), 0))) AS idx, successful_chunks AS l FROM r
  UNION ALL
  SELECT report_file, embedding_dimension, 'failed', unnest(range(coalesce(len(failed_chunks), 0))), failed_chunks
  FROM r),
flat AS (
  SELECT report_file, dim, list, idx::INT AS idx, l[idx + 1].success AS success, l[idx + 1].rows AS rows,
         l[idx + 1].chunk_start AS chunk_start,
         CASE WHEN regexp_full_match(l[idx + 1].chunk_start, '[0-9]+') THEN TRY_CAST(l[idx + 1].chunk_start AS BIGINT) END
           AS start_pos,
         l[idx + 1].filename AS filename, l[idx + 1].error AS error,
         regexp_extract(report_file, '^(.*)/[^/]*$', 1) AS root
  FROM e), stored AS (
  SELECT shard_file, regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 1) AS root, regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 2) AS model,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 3) AS INTEGER) AS dim,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 4) AS BIGINT) + row_in_shard AS position,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 4) AS BIGINT) AS chunk_start
  FROM shard_vectors WHERE regexp_matches(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$') AND shard_file NOT LIKE '%.tmp'),
o AS (
  SELECT *, TRY_CAST(regexp_extract(regexp_extract(report_file, '([^/]*)$', 1), '^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$', 1) AS INTEGER) AS name_dim
  FROM flat WHERE start_pos IS NOT NULL),
fails AS (
  SELECT root, name_dim AS dim, start_pos AS chunk_start, count(*) AS n_failures, min(report_file) AS first_fail
  FROM o WHERE NOT success GROUP BY ALL),
files AS (SELECT root, dim, chunk_start, count(DISTINCT shard_file) AS n_files FROM stored GROUP BY ALL)
SELECT f.root, f.dim, f.chunk_start, f.n_failures, s.n_files,
       EXISTS (SELECT 1 FROM o WHERE o.success AND o.root = f.root AND o.name_dim = f.dim AND o.start_pos = f.chunk_start
               AND o.report_file > f.first_fail) AS later_success
FROM fails f JOIN files s USING (root, dim, chunk_start)
