WITH prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL),
inputs AS (
  SELECT position, replace(title, chr(10), ' ') || ' ' || replace(text, chr(10), ' ') AS input FROM prep)
SELECT md5(input) AS input_md5, count(*) AS n_rows, min(position) AS first_position, length(input)::INT AS n_chars
FROM inputs GROUP BY input
