SELECT '_id' AS "column", count(*) AS n_rows,
       count(*) FILTER (WHERE _id IS NULL) AS n_null,
       count(*) FILTER (WHERE _id = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(_id, '[ \t\n\r\f\x0B]+')) AS n_blank,
       count(*) FILTER (WHERE _id IN ('NA', 'N/A', 'null', 'None', 'nan')) AS n_placeholder,
       count(*) FILTER (WHERE contains(_id, chr(10))) AS n_line_feed,
       count(*) FILTER (WHERE contains(_id, chr(13))) AS n_carriage_return,
       max(length(_id))::INT AS max_chars
FROM corpus
UNION ALL
SELECT 'title' AS "column", count(*) AS n_rows,
       count(*) FILTER (WHERE title IS NULL) AS n_null,
       count(*) FILTER (WHERE title = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(title, '[ \t\n\r\f\x0B]+')) AS n_blank,
       count(*) FILTER (WHERE title IN ('NA', 'N/A', 'null', 'None', 'nan')) AS n_placeholder,
       count(*) FILTER (WHERE contains(title, chr(10))) AS n_line_feed,
       count(*) FILTER (WHERE contains(title, chr(13))) AS n_carriage_return,
       max(length(title))::INT AS max_chars
FROM corpus
UNION ALL
SELECT 'text' AS "column", count(*) AS n_rows,
       count(*) FILTER (WHERE text IS NULL) AS n_null,
       count(*) FILTER (WHERE text = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(text, '[ \t\n\r\f\x0B]+')) AS n_blank,
       count(*) FILTER (WHERE text IN ('NA', 'N/A', 'null', 'None', 'nan')) AS n_placeholder,
       count(*) FILTER (WHERE contains(text, chr(10))) AS n_line_feed,
       count(*) FILTER (WHERE contains(text, chr(13))) AS n_carriage_return,
       max(length(text))::INT AS max_chars
FROM corpus
