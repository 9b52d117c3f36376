WITH c AS (
  SELECT CAST(CASE WHEN label = false THEN 1.0 ELSE 0.0 END AS DOUBLE) AS actual, CAST(CASE WHEN (CASE WHEN contains(lower(appOrSite), 'app') THEN 1 WHEN contains(lower(appOrSite), 'site') THEN 2 ELSE 3 END) = 1 AND (CASE WHEN "timestamp" IS NULL THEN 5 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 20 THEN 1 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 15 THEN 2 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 10 THEN 3 ELSE 4 END) = 1 THEN 0.0 ELSE 1.0 END AS DOUBLE) AS prediction FROM impression_log
),
cells(actual, prediction) AS (VALUES (0.0::DOUBLE, 0.0::DOUBLE), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0))
SELECT cells.actual, cells.prediction, count(c.actual) AS n
FROM cells LEFT JOIN c ON c.actual = cells.actual AND c.prediction = cells.prediction
GROUP BY cells.actual, cells.prediction
