WITH c AS (
  SELECT CAST(CASE WHEN label = false THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label_code, CAST(CASE WHEN (CASE WHEN contains(lower(appOrSite), 'app') THEN 1 WHEN contains(lower(appOrSite), 'site') THEN 2 ELSE 3 END) = 1 AND (CASE WHEN "timestamp" IS NULL THEN 5 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 20 THEN 1 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 15 THEN 2 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 10 THEN 3 ELSE 4 END) = 1 THEN 0.0 ELSE 1.0 END AS DOUBLE) AS prediction FROM impression_log
),
ranked AS (
  SELECT label_code, CAST(row_number() OVER (ORDER BY n DESC, label_code) - 1 AS DOUBLE) AS pred
  FROM (SELECT label_code, count(*) AS n FROM c GROUP BY 1)
),
p AS (SELECT ranked.pred, c.prediction FROM c JOIN ranked USING (label_code)),
cells(pred, prediction) AS (VALUES (0.0::DOUBLE, 0.0::DOUBLE), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0))
SELECT cells.pred, cells.prediction, count(p.pred) AS n
FROM cells LEFT JOIN p ON p.pred = cells.pred AND p.prediction = cells.prediction
GROUP BY cells.pred, cells.prediction
