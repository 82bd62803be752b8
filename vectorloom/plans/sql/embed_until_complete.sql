WITH prep AS (
  SELECT rank() OVER (ORDER BY row_pos) - 1 AS position, row_pos, _id, title, text
  FROM corpus WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL),
inputs AS (SELECT position, replace(title, chr(10), ' ') || ' ' || replace(text, chr(10), ' ') AS input FROM prep),
chunks AS (SELECT position - position % 50 AS cs, count(*) AS rows, max(length(input)) > 16000 AS poison
           FROM inputs GROUP BY 1),
waves AS (SELECT unnest(range(1, 6)) AS w),
fails AS (SELECT c.cs, c.rows, w.w, c.poison OR (c.cs // 50 + w.w) % 7 = 0 AS fail FROM chunks c CROSS JOIN waves w),
first_ok AS (SELECT cs, rows, min(w) FILTER (WHERE NOT fail) AS ok_wave FROM fails GROUP BY cs, rows),
wave_fail AS (
  SELECT f.w, count(*) FILTER (WHERE f.fail AND (o.ok_wave IS NULL OR o.ok_wave > f.w)) AS n_fail
  FROM fails f JOIN first_ok o USING (cs) GROUP BY f.w),
last_wave AS (SELECT coalesce(min(w) FILTER (WHERE n_fail = 0), 5) AS lw FROM wave_fail)
SELECT cs AS chunk_start, rows, CASE WHEN ok_wave <= (SELECT lw FROM last_wave) THEN ok_wave END::INT AS done_wave,
       coalesce(ok_wave <= (SELECT lw FROM last_wave), false) AS done
FROM first_ok
