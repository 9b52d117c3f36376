SELECT request_id, size,
       CASE WHEN size IS NULL THEN 'N/A'
            ELSE CAST(size[1] AS VARCHAR) || 'x' || CAST(size[2] AS VARCHAR) END AS size_category
FROM bid_requests
