WITH m AS (
  SELECT avg(bidfloor) AS mean FROM bid_requests WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor)
)
SELECT request_id, bidfloor,
       CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN m.mean ELSE bidfloor END AS "bidFloor"
FROM bid_requests, m
