WITH prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL)
SELECT title, count(*) AS n_passages, sum(length(text))::BIGINT AS n_chars, min(position) AS first_position,
       max(position) AS last_position, count(*) / (SELECT count(*) FROM prep)::DOUBLE AS share
FROM prep GROUP BY title
