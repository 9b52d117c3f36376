SELECT request_id, appOrSite, "timestamp", size, os, bidfloor, publisher, media, "user", interests, "type", exchange
FROM bid_requests
