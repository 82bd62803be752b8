WITH dims AS (SELECT len(embedding) AS d, count(*) AS n FROM published_vectors GROUP BY 1),
dim AS (SELECT d FROM dims ORDER BY n DESC, d LIMIT 1),
rep AS (SELECT _id FROM published_vectors WHERE _id IS NOT NULL GROUP BY _id HAVING count(*) > 1),
f AS (
  SELECT row_pos, _id, embedding,
         len(embedding) <> (SELECT d FROM dim) AS bad_length,
         len(list_filter(embedding, lambda x: x IS NULL)) > 0 AS null_value,
         len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) > 0 AS nan,
         len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR x <> 0 OR isnan(x))) = 0 AS zero,
         title IS NULL OR text IS NULL AS null_text,
         _id IN (SELECT _id FROM rep) AS repeated_id
  FROM published_vectors),
g AS (SELECT *, NOT null_value AND NOT nan
                AND abs(sqrt(list_sum(list_transform(embedding, lambda x: x * x))) - 1) > 1e-3 AS not_unit FROM f)
SELECT row_pos, 'bad_length' AS issue, _id FROM g WHERE bad_length
UNION ALL SELECT row_pos, 'null_value', _id FROM g WHERE null_value
UNION ALL SELECT row_pos, 'nan', _id FROM g WHERE nan
UNION ALL SELECT row_pos, 'zero', _id FROM g WHERE zero
UNION ALL SELECT row_pos, 'not_unit', _id FROM g WHERE not_unit
UNION ALL SELECT row_pos, 'null_text', _id FROM g WHERE null_text
UNION ALL SELECT row_pos, 'repeated_id', _id FROM g WHERE coalesce(repeated_id, false)
