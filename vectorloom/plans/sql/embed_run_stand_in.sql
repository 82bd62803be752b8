WITH prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL),
inputs AS (SELECT position, replace(title, chr(10), ' ') || ' ' || replace(text, chr(10), ' ') AS input FROM prep)
SELECT position, position - position % 50 AS chunk_start, 'te-large' AS model, 3072 AS dim, list_transform(range(3072), lambda j: ('0x' || substr(md5('te-large:' || j || ':' || input), 1, 8))::BIGINT / 2147483648.0 - 1) AS embedding
FROM inputs WHERE position < 10000
