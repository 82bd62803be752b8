WITH f AS (
  SELECT row_pos, embedding,
         len(list_filter(embedding, lambda x: x IS NULL)) > 0 AS has_null,
         len(list_filter(embedding, lambda x: isnan(x))) > 0 AS has_nan,
         len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) > 0 AS non_finite,
         sqrt(list_sum(list_transform(embedding, lambda x: x * x))) AS n
  FROM published_vectors)
SELECT row_pos,
       CASE WHEN NOT has_null AND NOT non_finite AND n > 0 THEN list_transform(embedding, lambda x: x / n) END AS embedding,
       CASE WHEN NOT has_null AND NOT has_nan THEN n END AS norm,
       NOT has_null AND NOT non_finite AND n > 0 AS ok
FROM f
