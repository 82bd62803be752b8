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
o AS (SELECT * FROM flat WHERE start_pos IS NOT NULL)
SELECT root, dim, start_pos AS chunk_start, count(*) FILTER (WHERE NOT success) AS n_failures,
       list_sort(list_distinct(list(error) FILTER (WHERE NOT success AND error IS NOT NULL))) AS errors
FROM o GROUP BY root, dim, start_pos
HAVING count(*) FILTER (WHERE success) = 0 AND count(DISTINCT report_file) FILTER (WHERE NOT success) >= 2
