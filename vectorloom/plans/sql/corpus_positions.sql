WITH prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL)
SELECT row_pos, position FROM prep
