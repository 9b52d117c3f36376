SELECT publisher, count(*) AS rows, count(label) AS labelled,
       count(*) FILTER (WHERE label) AS clicks,
       count(*) FILTER (WHERE label) / nullif(count(label), 0) AS click_rate
FROM impression_log
GROUP BY publisher
