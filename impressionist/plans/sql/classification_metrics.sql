WITH c AS (
  SELECT CAST(CASE WHEN label = false THEN 1.0 ELSE 0.0 END AS DOUBLE) AS actual, CAST(CASE WHEN (CASE WHEN contains(lower(appOrSite), 'app') THEN 1 WHEN contains(lower(appOrSite), 'site') THEN 2 ELSE 3 END) = 1 AND (CASE WHEN "timestamp" IS NULL THEN 5 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 20 THEN 1 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 15 THEN 2 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 10 THEN 3 ELSE 4 END) = 1 THEN 0.0 ELSE 1.0 END AS DOUBLE) AS prediction FROM impression_log
),
n AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE actual = 0 AND prediction = 0) AS n00,
         count(*) FILTER (WHERE actual = 0 AND prediction = 1) AS n01,
         count(*) FILTER (WHERE actual = 1 AND prediction = 0) AS n10,
         count(*) FILTER (WHERE actual = 1 AND prediction = 1) AS n11
  FROM c
)
SELECT rows,
       100.0 * (n00 + n11) / nullif(rows, 0) AS accuracy,
       100.0 * n00 / nullif(n00 + n01, 0) AS click_recall,
       100.0 * n00 / nullif(n00 + n10, 0) AS click_precision
FROM n
