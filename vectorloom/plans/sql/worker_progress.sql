WITH r AS (SELECT DISTINCT ON (report_file) * FROM progress_reports ORDER BY report_file),
named AS (
  SELECT *, regexp_extract(report_file, '^(.*)/[^/]*$', 1) AS root,
         regexp_extract(report_file, '([^/]*)$', 1) AS base,
         CASE WHEN regexp_matches(regexp_extract(report_file, '([^/]*)$', 1), '^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$')
              THEN TRY_CAST(regexp_extract(regexp_extract(report_file, '([^/]*)$', 1), '^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$', 1) AS INTEGER) END
           AS name_dim,
         CASE WHEN regexp_matches(regexp_extract(report_file, '([^/]*)$', 1), '^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$')
              THEN regexp_extract(regexp_extract(report_file, '([^/]*)$', 1), '^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$', 2) END AS run_id
  FROM r), stored AS (
  SELECT shard_file, regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 1) AS root, regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 2) AS model,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 3) AS INTEGER) AS dim,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 4) AS BIGINT) + row_in_shard AS position,
         TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 4) AS BIGINT) AS chunk_start
  FROM shard_vectors WHERE regexp_matches(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$') AND shard_file NOT LIKE '%.tmp'),
s AS (
  SELECT root, model, dim, count(DISTINCT shard_file) AS n_files, count(DISTINCT position) AS n_positions,
         min(position) AS min_position, max(position) AS max_position
  FROM stored GROUP BY ALL)
SELECT s.root, s.model, s.dim, s.n_files, s.n_positions, s.min_position, s.max_position,
       (SELECT count(DISTINCT n.report_file) FROM named n
         WHERE starts_with(n.report_file, s.root || '/') AND n.name_dim = s.dim) AS n_reports,
       (SELECT arg_max(n.run_id, n.report_file) FROM named n
         WHERE starts_with(n.report_file, s.root || '/') AND n.name_dim = s.dim) AS last_run_id
FROM s
