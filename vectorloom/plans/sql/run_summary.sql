WITH r AS (SELECT DISTINCT ON (report_file) * FROM progress_reports ORDER BY report_file),
s AS (
  SELECT report_file, summary, coalesce(len(successful_chunks), 0)::BIGINT AS successful,
         coalesce(len(failed_chunks), 0)::BIGINT AS failed,
         coalesce((SELECT sum(coalesce(x.rows, 0)) FROM (SELECT unnest(successful_chunks) AS x)), 0)::BIGINT AS rows_processed
  FROM r)
SELECT report_file, successful, failed, rows_processed,
       coalesce(summary IS NOT NULL AND summary.successful_chunks = successful AND summary.failed_chunks = failed
                AND summary.total_rows_processed = rows_processed, false) AS matches
FROM s
