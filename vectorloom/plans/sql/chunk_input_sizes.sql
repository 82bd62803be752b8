WITH prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL),
inputs AS (
  SELECT position, replace(title, chr(10), ' ') || ' ' || replace(text, chr(10), ' ') AS input FROM prep)
SELECT position - position % 50 AS chunk_start, count(*) AS rows, sum(length(input))::BIGINT AS total_chars,
       max(length(input))::INT AS max_chars, count(*) FILTER (WHERE length(input) > 16000) AS n_over_limit,
       count(DISTINCT input) AS n_distinct_inputs
FROM inputs WHERE position >= 0 AND position < 10000 GROUP BY 1
