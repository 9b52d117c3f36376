SELECT CAST(make_date(1970, 1, 1) + CAST(floor("timestamp" / 86400) AS INTEGER) AS DATE) AS day,
       count(*) AS rows, count(*) FILTER (WHERE label) AS clicks,
       count(DISTINCT CASE WHEN "user" <> '' THEN "user" END) AS users
FROM impression_log
WHERE "timestamp" >= 1788220800 AND "timestamp" < 1790812800
GROUP BY 1
