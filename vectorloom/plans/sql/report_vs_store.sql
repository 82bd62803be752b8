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
  FROM e),
reported AS (SELECT DISTINCT filename AS path FROM flat WHERE success AND filename IS NOT NULL),
st AS (SELECT DISTINCT shard_file AS path FROM shard_vectors WHERE shard_file NOT LIKE '%.tmp')
SELECT path, 'reported_missing' AS status FROM reported WHERE path NOT IN (SELECT path FROM st)
UNION ALL
SELECT path, 'unreported' FROM st WHERE path NOT IN (SELECT path FROM reported)
