WITH sizes AS (SELECT count(*) AS n, ceil(0.01 * count(*))::BIGINT AS t FROM published_vectors)
SELECT 'train' AS "table", range AS pos, true AS in_table, true AS in_npy, true AS equal
FROM range((SELECT n - t FROM sizes))
UNION ALL
SELECT unnest(['test', 'neighbors', 'distances']), range, true, true, true FROM range((SELECT t FROM sizes))
