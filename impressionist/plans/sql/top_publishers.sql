WITH total AS (SELECT count(*) AS n FROM impression_log),
counts AS (
  SELECT publisher, count(*) AS rows FROM impression_log
  WHERE publisher IS NOT NULL AND publisher <> '' GROUP BY publisher
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, publisher) AS INTEGER) AS rank, publisher, rows,
       rows / total.n AS share
FROM counts, total
ORDER BY rows DESC, publisher
LIMIT 20
