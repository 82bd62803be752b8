WITH lines AS (SELECT DISTINCT path, size_bytes, modified_at, listed_at FROM shard_files),
cur AS (
  SELECT path, arg_max(size_bytes, listed_at) AS size_bytes, arg_max(modified_at, listed_at) AS modified_at,
         min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at, count(DISTINCT listed_at) AS n_snapshots
  FROM lines GROUP BY path),
shards AS (
  SELECT path, size_bytes, path LIKE '%.tmp' AS is_tmp,
         TRY_CAST(regexp_extract(path, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 3) AS BIGINT) AS dim,
         TRY_CAST(regexp_extract(path, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 5) AS BIGINT) AS rows
  FROM cur WHERE regexp_matches(path, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$'))
SELECT path, is_tmp, 128 + rows * dim * 8 AS expected_bytes, size_bytes,
       CASE WHEN dim > 0 THEN floor((size_bytes - 128) / (dim * 8.0))::BIGINT END AS implied_rows
FROM shards WHERE size_bytes <> 128 + rows * dim * 8
