WITH versions AS (
  SELECT impid, appOrSite, bidfloor, city, exchange, interests, label, media, network, os, publisher, size, "timestamp", "type", "user", count(*) AS n FROM impression_log GROUP BY ALL
)
SELECT impid, sum(n)::BIGINT AS copies, count(*) AS versions,
       count(DISTINCT label) AS labels,
       coalesce(bool_or(label), false) AS any_click
FROM versions
GROUP BY impid
HAVING count(*) >= 2
