WITH c AS (SELECT impid, CAST(CASE WHEN label = false THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label_code FROM impression_log),
r AS (SELECT count(*) FILTER (WHERE label_code = 0.0) / count(*) AS share FROM c)
SELECT impid, label_code, CASE WHEN label_code = 0.0 THEN r.share ELSE 1 - r.share END AS class_weight
FROM c, r
