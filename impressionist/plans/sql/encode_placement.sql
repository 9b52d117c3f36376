SELECT request_id, appOrSite,
       CASE WHEN contains(lower(appOrSite), 'app') THEN 1
            WHEN contains(lower(appOrSite), 'site') THEN 2
            ELSE 3 END AS placement_code
FROM bid_requests
