WITH preds AS (
  SELECT request_id, CAST(CASE WHEN (CASE WHEN contains(lower(appOrSite), 'app') THEN 1 WHEN contains(lower(appOrSite), 'site') THEN 2 ELSE 3 END) = 1 AND (CASE WHEN "timestamp" IS NULL THEN 5 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 20 THEN 1 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 15 THEN 2 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 10 THEN 3 ELSE 4 END) = 1 THEN 0.0 ELSE 1.0 END AS DOUBLE) AS prediction FROM bid_requests
)
SELECT r.request_id, preds.prediction = 0.0 AS label, r.impid, r.appOrSite, r.bidfloor, r.city, r.exchange,
       r.interests, r.media, r.network, r.os, r.publisher,
       '[' || coalesce(array_to_string(CAST(list_filter(r.size, lambda x: x IS NOT NULL) AS VARCHAR[]), ','), '') || ']' AS size,
       r."timestamp", r."type", r."user"
FROM preds LEFT JOIN bid_requests r USING (request_id)
