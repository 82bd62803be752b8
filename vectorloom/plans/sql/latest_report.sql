WITH r AS (SELECT DISTINCT ON (report_file) * FROM progress_reports ORDER BY report_file),
named AS (
  SELECT *, regexp_extract(report_file, '^(.*)/[^/]*$', 1) AS root,
         regexp_extract(report_file, '([^/]*)$', 1) AS base,
         CASE WHEN regexp_matches(regexp_extract(report_file, '([^/]*)$', 1), '^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$')
              THEN TRY_CAST(regexp_extract(regexp_extract(report_file, '([^/]*)$', 1), '^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$', 1) AS INTEGER) END
           AS name_dim,
         CASE WHEN regexp_matches(regexp_extract(report_file, '([^/]*)$', 1), '^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$')
              THEN regexp_extract(regexp_extract(report_file, '([^/]*)$', 1), '^progress_report_dim_([0-9]+)_([0-9]{8}_[0-9]{6})\.json$', 2) END AS run_id
  FROM r)
SELECT root, name_dim AS dim, report_file, run_id, summary IS NOT NULL AND successful_chunks IS NOT NULL AS readable,
       coalesce(len(failed_chunks), 0)::BIGINT AS n_failed
FROM (SELECT *, row_number() OVER (PARTITION BY root, name_dim ORDER BY report_file DESC) AS rk FROM named
      WHERE name_dim IS NOT NULL)
WHERE rk = 1
