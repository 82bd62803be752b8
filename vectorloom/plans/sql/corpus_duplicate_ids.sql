WITH per_id AS (
  SELECT _id, count(*) AS n_rows, min(row_pos) AS first_row_pos
  FROM corpus WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) >= 2),
contents AS (
  SELECT _id, count(*) AS n_contents FROM (SELECT DISTINCT _id, title, text FROM corpus WHERE _id IS NOT NULL)
  GROUP BY _id)
SELECT p._id, p.n_rows, c.n_contents, p.first_row_pos, c.n_contents > 1 AS conflicting
FROM per_id p JOIN contents c USING (_id)
