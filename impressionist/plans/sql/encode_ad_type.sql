SELECT request_id, "type",
       CASE WHEN "type" = 'CLICK' THEN 4
            WHEN "type" IN ('0', '1', '2', '3') THEN CAST("type" AS INTEGER)
            ELSE 5 END AS type_code
FROM bid_requests
