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
f AS (
  SELECT *, CASE WHEN regexp_matches(error, '^Error code: [0-9]{3}') THEN 'http_' || regexp_extract(error, '^Error code: ([0-9]{3})', 1)
                 WHEN starts_with(error, 'Process error') OR error = 'Request timed out.' THEN 'timeout'
                 WHEN error IS NULL OR error = '' THEN 'empty'
                 ELSE 'other' END AS error_class
  FROM flat WHERE list = 'failed')
SELECT dim, error_class, count(*) AS n_failures, count(DISTINCT report_file) AS n_reports FROM f GROUP BY ALL
