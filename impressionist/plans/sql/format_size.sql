SELECT request_id, size,
       '[' || coalesce(array_to_string(CAST(list_filter(size, lambda x: x IS NOT NULL) AS VARCHAR[]), ','), '') || ']' AS size_text
FROM bid_requests
