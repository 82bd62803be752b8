WITH prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL),
inputs AS (SELECT position, replace(title, chr(10), ' ') || ' ' || replace(text, chr(10), ' ') AS input FROM prep),
sel AS (SELECT *, position - position % 50 AS cs FROM inputs WHERE position < 10000),
chunks AS (SELECT cs, count(*) AS rows FROM sel GROUP BY cs)
SELECT position, 'te-large/embedded_kb_dim_8_' || cs || '_' || rows || '.npy' AS shard_file, list_transform(range(8), lambda j: ('0x' || substr(md5('te-large:' || j || ':' || input), 1, 8))::BIGINT / 2147483648.0 - 1) AS embedding
FROM sel JOIN chunks USING (cs)
