SELECT impid, appOrSite, bidfloor, city, exchange, interests, label, media, network, os, publisher, size, "timestamp", "type", "user", count(*) AS copies
FROM impression_log
GROUP BY ALL
