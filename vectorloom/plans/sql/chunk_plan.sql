WITH prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL)
SELECT position - position % 50 AS chunk_start, count(*) AS rows, min(position) AS first_position,
       max(position) AS last_position
FROM prep WHERE position >= 0 AND position < 10000 GROUP BY 1
