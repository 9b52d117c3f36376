SELECT request_id, "user", coalesce("user", 'N/A') AS user_filled
FROM bid_requests
