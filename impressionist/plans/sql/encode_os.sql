SELECT request_id, os,
       CASE WHEN contains(lower(os), 'android') THEN 1
            WHEN contains(lower(os), 'ios') THEN 2
            WHEN contains(lower(os), 'windows') THEN 3
            WHEN contains(lower(os), 'rim') THEN 4
            ELSE 0 END AS os_code
FROM bid_requests
