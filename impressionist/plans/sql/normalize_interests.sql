SELECT request_id, interests,
       string_split(coalesce(regexp_replace(interests, 'IAB|-[0-9]*', '', 'g'), 'UNKNOWN'), ',') AS tokens
FROM bid_requests
