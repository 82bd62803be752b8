WITH every_path AS (
  SELECT shard_file AS path FROM shard_vectors UNION SELECT path FROM shard_files),
tmp AS (SELECT path AS tmp_path, regexp_replace(path, '\.tmp$', '') AS final_path FROM every_path
        WHERE path LIKE '%.npy.tmp')
SELECT tmp_path, final_path,
       final_path IN (SELECT path FROM every_path) AS final_exists,
       (SELECT count(*) FROM shard_vectors s WHERE s.shard_file = tmp_path) AS rows_found,
       tmp_path IN (SELECT path FROM shard_files) AS listed
FROM tmp
