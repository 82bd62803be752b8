WITH lines AS (SELECT DISTINCT path, size_bytes, modified_at, listed_at,
                                 (listed_at AT TIME ZONE 'UTC')::DATE AS day FROM shard_files),
days AS (SELECT day, max(listed_at) AS last, rank() OVER (ORDER BY day) - 1 AS idx FROM lines GROUP BY day),
per_path AS (SELECT path, arg_min(modified_at, listed_at) AS modified_at, min(day) AS first_snapshot
             FROM lines GROUP BY path),
expected AS (
  SELECT p.path, p.modified_at, p.first_snapshot,
         (SELECT min(d.idx) FROM days d WHERE d.last >= p.modified_at) AS e_idx,
         (SELECT d.idx FROM days d WHERE d.day = p.first_snapshot) AS f_idx
  FROM per_path p)
SELECT e.path, e.modified_at, d.day AS expected_snapshot, e.first_snapshot, (e.f_idx - e.e_idx)::INT AS snapshots_late
FROM expected e JOIN days d ON d.idx = e.e_idx
WHERE e.f_idx > e.e_idx
