WITH coded AS (
  SELECT code, media_id FROM media_sources WHERE code IS NOT NULL
)
SELECT r.request_id, r.media,
       coalesce((SELECT min(c.code) FROM coded c WHERE contains(r.media, c.media_id)), 0) AS media_code
FROM bid_requests r
