WITH first_rows AS (SELECT * FROM corpus ORDER BY row_pos LIMIT 1000000)
SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, _id, title, text
FROM first_rows
WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL
