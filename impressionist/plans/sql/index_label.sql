WITH c AS (SELECT impid, CAST(CASE WHEN label = false THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label_code FROM impression_log),
ranked AS (
  SELECT label_code, CAST(row_number() OVER (ORDER BY n DESC, label_code) - 1 AS DOUBLE) AS pred
  FROM (SELECT label_code, count(*) AS n FROM c GROUP BY 1)
)
SELECT c.impid, c.label_code, ranked.pred FROM c JOIN ranked USING (label_code)
