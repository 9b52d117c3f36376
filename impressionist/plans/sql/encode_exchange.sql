WITH coded AS (
  SELECT code, exchange_id FROM ad_exchanges WHERE code IS NOT NULL
)
SELECT r.request_id, r.exchange,
       coalesce((SELECT min(c.code) FROM coded c WHERE contains(r.exchange, c.exchange_id)), 0) AS exchange_code
FROM bid_requests r
