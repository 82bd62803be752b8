WITH r AS (SELECT DISTINCT ON (report_file) * FROM progress_reports
           WHERE starts_with(report_file, 'runs/w00/output/progress_report_dim_64_') ORDER BY report_file),
latest AS (SELECT failed_chunks FROM r ORDER BY report_file DESC LIMIT 1),
f AS (SELECT unnest(range(coalesce(len(failed_chunks), 0))) AS idx, failed_chunks AS l FROM latest),
starts AS (SELECT TRY_CAST(l[idx + 1].chunk_start AS BIGINT) AS chunk_start, l[idx + 1].error AS error, idx FROM f
           WHERE regexp_full_match(l[idx + 1].chunk_start, '[0-9]+')),
done AS (SELECT DISTINCT TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 4) AS BIGINT) AS chunk_start FROM shard_vectors
         WHERE regexp_matches(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$') AND shard_file NOT LIKE '%.tmp'
           AND starts_with(shard_file, 'runs/w00/output/')
           AND TRY_CAST(regexp_extract(shard_file, '^(.*)/([^/]+)/embedded_kb_dim_([0-9]+)_([0-9]+)_([0-9]+)\.npy(\.tmp)?$', 3) AS INTEGER) = 64)
SELECT chunk_start, arg_min(error, idx) AS error, chunk_start IN (SELECT chunk_start FROM done) AS already_done
FROM starts GROUP BY chunk_start
