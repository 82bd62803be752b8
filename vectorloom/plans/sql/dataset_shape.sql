WITH ranked AS (
  SELECT *, rank() OVER (ORDER BY md5('42:' || row_pos), row_pos) - 1 AS rk FROM published_vectors),
tsize AS (SELECT ceil(0.01 * count(*))::BIGINT AS t FROM published_vectors),
sp AS (
  SELECT *, CASE WHEN rk < (SELECT t FROM tsize) THEN 'test' ELSE 'train' END AS split,
         CASE WHEN rk < (SELECT t FROM tsize) THEN rk ELSE rk - (SELECT t FROM tsize) END AS split_pos
  FROM ranked)
SELECT split, count(*) AS n_vectors, min(len(embedding))::INT AS min_dim, max(len(embedding))::INT AS max_dim,
       count(*) FILTER (WHERE len(list_filter(embedding, lambda x: x IS NULL)) > 0) AS n_null_values,
       count(*) FILTER (WHERE len(list_filter(embedding, lambda x: isnan(x))) > 0) AS n_nan
FROM sp GROUP BY split
