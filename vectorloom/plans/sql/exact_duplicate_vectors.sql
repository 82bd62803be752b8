SELECT min(row_pos) AS first_row_pos, count(*) AS n_rows, count(DISTINCT _id) AS n_ids,
       count(DISTINCT text) + (count(*) FILTER (WHERE text IS NULL) > 0)::INT AS n_texts,
       list_sort(list(row_pos)) AS row_positions
FROM published_vectors GROUP BY embedding HAVING count(*) >= 2
