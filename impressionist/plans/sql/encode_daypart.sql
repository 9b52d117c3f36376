SELECT request_id, "timestamp",
       CASE WHEN "timestamp" IS NULL THEN 5
            WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 20 THEN 1
            WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 15 THEN 2
            WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 10 THEN 3
            ELSE 4 END AS daypart
FROM bid_requests
