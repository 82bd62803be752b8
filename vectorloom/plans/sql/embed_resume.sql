WITH prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL),
inputs AS (SELECT position, replace(title, chr(10), ' ') || ' ' || replace(text, chr(10), ' ') AS input FROM prep),
chunks AS (SELECT position - position % 50 AS chunk_start, count(*) AS rows, max(length(input)) > 16000 AS poison
           FROM inputs WHERE position < 10000 GROUP BY 1)
SELECT chunk_start, rows,
       CASE WHEN 'runs/w00/output/te-large/embedded_kb_dim_64_' || chunk_start || '_' || rows || '.npy'
                 IN (SELECT shard_file FROM shard_vectors) THEN 'skip' ELSE 'call' END AS status
FROM chunks
