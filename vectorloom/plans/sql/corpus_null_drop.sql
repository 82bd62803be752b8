SELECT row_pos, _id, title, text
FROM corpus
WHERE _id IS NOT NULL AND title IS NOT NULL AND text IS NOT NULL
