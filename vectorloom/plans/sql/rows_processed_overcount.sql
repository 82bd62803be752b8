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
claims AS (
  SELECT root, name_dim AS dim, count(*) AS n_reports, coalesce(sum(summary.total_rows_processed), 0)::BIGINT AS claimed
  FROM named WHERE name_dim IS NOT NULL GROUP BY ALL),
emb AS (
  SELECT c.root, c.dim, count(DISTINCT s.position) AS embedded
  FROM claims c JOIN stored s ON starts_with(s.shard_file, c.root || '/') AND s.dim = c.dim GROUP BY ALL)
SELECT c.root, c.dim, c.n_reports, c.claimed, coalesce(e.embedded, 0) AS embedded,
       (c.claimed - coalesce(e.embedded, 0))::BIGINT AS overcount
FROM claims c LEFT JOIN emb e USING (root, dim)
