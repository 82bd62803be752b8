WITH lines AS (SELECT DISTINCT path, size_bytes, modified_at, listed_at FROM shard_files),
cur AS (
  SELECT path, arg_max(size_bytes, listed_at) AS size_bytes, arg_max(modified_at, listed_at) AS modified_at,
         min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at, count(DISTINCT listed_at) AS n_snapshots
  FROM lines GROUP BY path)
SELECT path, size_bytes, modified_at, first_listed_at, last_listed_at, n_snapshots FROM cur
