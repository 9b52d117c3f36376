WITH c AS (SELECT CAST(CASE WHEN label = false THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label_code FROM impression_log),
k(label_code) AS (VALUES (0.0::DOUBLE), (1.0::DOUBLE)),
n AS (SELECT count(*) AS total FROM c)
SELECT k.label_code, count(c.label_code) AS rows, count(c.label_code) / n.total AS share
FROM k LEFT JOIN c ON c.label_code = k.label_code, n
GROUP BY k.label_code, n.total
