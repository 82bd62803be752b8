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
SELECT report_file, root, name_dim AS dim, run_id, strptime(run_id, '%Y%m%d_%H%M%S') AS run_time,
       TRY_CAST("timestamp" AS TIMESTAMP) AS report_time,
       coalesce(name_dim = embedding_dimension, false) AS name_matches_dim
FROM named
