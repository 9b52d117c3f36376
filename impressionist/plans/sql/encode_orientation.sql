SELECT request_id, size,
       CASE WHEN size[1] > size[2] THEN 2
            WHEN size[1] < size[2] THEN 3
            ELSE 0 END AS orientation
FROM bid_requests
