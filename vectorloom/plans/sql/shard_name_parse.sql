WITH paths AS (SELECT DISTINCT path FROM shard_files),
p AS (
  SELECT path, regexp_matches(path, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$') AS is_shard,
         regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$') AS is_report
  FROM paths)
SELECT path,
       CASE WHEN is_shard AND path LIKE '%.npy.tmp' THEN 'tmp' WHEN is_shard THEN 'shard'
            WHEN is_report THEN 'report' ELSE 'other' END AS kind,
       CASE WHEN is_shard THEN regexp_extract(path, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 1)
            WHEN is_report THEN regexp_extract(path, '^(.*)/[^/]*$', 1) END AS root,
       CASE WHEN is_shard THEN regexp_extract(path, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 2) END AS model,
       CASE WHEN is_shard THEN TRY_CAST(regexp_extract(path, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 3) AS INTEGER)
            WHEN is_report THEN TRY_CAST(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$', 1) AS INTEGER)
       END AS dim,
       CASE WHEN is_shard THEN TRY_CAST(regexp_extract(path, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 4) AS BIGINT) END AS chunk_start,
       CASE WHEN is_shard THEN TRY_CAST(regexp_extract(path, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 5) AS BIGINT) END AS rows
FROM p
