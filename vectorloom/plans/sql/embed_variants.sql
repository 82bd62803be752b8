WITH prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL),
inputs AS (SELECT position, replace(title, chr(10), ' ') || ' ' || replace(text, chr(10), ' ') AS input FROM prep)
SELECT 'te-large' AS model, 64 AS dim, position, position - position % 50 AS chunk_start, list_transform(range(64), lambda j: ('0x' || substr(md5('te-large:' || j || ':' || input), 1, 8))::BIGINT / 2147483648.0 - 1) AS embedding FROM inputs WHERE position < 10000
UNION ALL
SELECT 'te-large' AS model, 32 AS dim, position, position - position % 50 AS chunk_start, list_transform(range(32), lambda j: ('0x' || substr(md5('te-large:' || j || ':' || input), 1, 8))::BIGINT / 2147483648.0 - 1) AS embedding FROM inputs WHERE position < 10000
UNION ALL
SELECT 'te-small' AS model, 48 AS dim, position, position - position % 50 AS chunk_start, list_transform(range(48), lambda j: ('0x' || substr(md5('te-small:' || j || ':' || input), 1, 8))::BIGINT / 2147483648.0 - 1) AS embedding FROM inputs WHERE position < 10000
