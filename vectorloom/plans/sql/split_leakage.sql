WITH ranked AS (
  SELECT *, rank() OVER (ORDER BY md5('42:' || row_pos), row_pos) - 1 AS rk FROM published_vectors),
tsize AS (SELECT ceil(0.01 * count(*))::BIGINT AS t FROM published_vectors),
sp AS (
  SELECT *, CASE WHEN rk < (SELECT t FROM tsize) THEN 'test' ELSE 'train' END AS split,
         CASE WHEN rk < (SELECT t FROM tsize) THEN rk ELSE rk - (SELECT t FROM tsize) END AS split_pos
  FROM ranked),
te AS (SELECT * FROM sp WHERE split = 'test'), tr AS (SELECT * FROM sp WHERE split = 'train'),
m AS (
  SELECT te.row_pos AS query_id,
         (SELECT count(*) FROM tr WHERE tr.embedding = te.embedding) AS n_same_vector,
         (SELECT count(*) FROM tr WHERE tr.title IS NOT DISTINCT FROM te.title AND tr.text IS NOT DISTINCT FROM te.text)
           AS n_same_text,
         (SELECT min(tr.row_pos) FROM tr WHERE tr.embedding = te.embedding
            OR (tr.title IS NOT DISTINCT FROM te.title AND tr.text IS NOT DISTINCT FROM te.text)) AS first_train_id
  FROM te)
SELECT * FROM m WHERE n_same_vector > 0 OR n_same_text > 0
