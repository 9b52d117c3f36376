SELECT request_id, publisher, coalesce(publisher, 'N/A') AS publisher_filled
FROM bid_requests
