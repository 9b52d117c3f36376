WITH ex AS (SELECT code, exchange_id FROM ad_exchanges WHERE code IS NOT NULL),
md AS (SELECT code, media_id FROM media_sources WHERE code IS NOT NULL),
t_enc AS (
  SELECT CASE WHEN contains(lower(appOrSite), 'app') THEN 1 WHEN contains(lower(appOrSite), 'site') THEN 2 ELSE 3 END AS appOrSite, CASE WHEN "timestamp" IS NULL THEN 5 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 20 THEN 1 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 15 THEN 2 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 10 THEN 3 ELSE 4 END AS "timestamp", CASE WHEN size[1] > size[2] THEN 2 WHEN size[1] < size[2] THEN 3 ELSE 0 END AS size, CASE WHEN contains(lower(os), 'android') THEN 1 WHEN contains(lower(os), 'ios') THEN 2 WHEN contains(lower(os), 'windows') THEN 3 WHEN contains(lower(os), 'rim') THEN 4 ELSE 0 END AS os,
         coalesce((SELECT min(md.code) FROM md WHERE contains(src.media, md.media_id)), 0) AS media, CASE WHEN "type" = 'CLICK' THEN 4 WHEN "type" IN ('0', '1', '2', '3') THEN CAST("type" AS INTEGER) ELSE 5 END AS "type", coalesce((SELECT min(ex.code) FROM ex WHERE contains(src.exchange, ex.exchange_id)), 0) AS exchange
  FROM impression_log src
),
s_enc AS (
  SELECT CASE WHEN contains(lower(appOrSite), 'app') THEN 1 WHEN contains(lower(appOrSite), 'site') THEN 2 ELSE 3 END AS appOrSite, CASE WHEN "timestamp" IS NULL THEN 5 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 20 THEN 1 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 15 THEN 2 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 10 THEN 3 ELSE 4 END AS "timestamp", CASE WHEN size[1] > size[2] THEN 2 WHEN size[1] < size[2] THEN 3 ELSE 0 END AS size, CASE WHEN contains(lower(os), 'android') THEN 1 WHEN contains(lower(os), 'ios') THEN 2 WHEN contains(lower(os), 'windows') THEN 3 WHEN contains(lower(os), 'rim') THEN 4 ELSE 0 END AS os,
         coalesce((SELECT min(md.code) FROM md WHERE contains(src.media, md.media_id)), 0) AS media, CASE WHEN "type" = 'CLICK' THEN 4 WHEN "type" IN ('0', '1', '2', '3') THEN CAST("type" AS INTEGER) ELSE 5 END AS "type", coalesce((SELECT min(ex.code) FROM ex WHERE contains(src.exchange, ex.exchange_id)), 0) AS exchange
  FROM bid_requests src
),
t AS (
  SELECT feature, code, count(*) AS n FROM t_enc, LATERAL (VALUES
         ('appOrSite', "appOrSite"),
         ('timestamp', "timestamp"),
         ('size', "size"),
         ('os', "os"),
         ('media', "media"),
         ('type', "type"),
         ('exchange', "exchange")) AS p(feature, code) GROUP BY ALL
),
s AS (
  SELECT feature, code, count(*) AS n FROM s_enc, LATERAL (VALUES
         ('appOrSite', "appOrSite"),
         ('timestamp', "timestamp"),
         ('size', "size"),
         ('os', "os"),
         ('media', "media"),
         ('type', "type"),
         ('exchange', "exchange")) AS p(feature, code) GROUP BY ALL
),
tn AS (SELECT count(*) AS n FROM impression_log),
sn AS (SELECT count(*) AS n FROM bid_requests),
shares AS (
  SELECT coalesce(t.feature, s.feature) AS feature,
         coalesce(t.n, 0) / tn.n AS ts, coalesce(s.n, 0) / sn.n AS ss
  FROM t FULL OUTER JOIN s ON t.feature = s.feature AND t.code = s.code, tn, sn
),
floored AS (
  SELECT feature,
         CASE WHEN ts = 0 THEN 0.0001 ELSE ts END AS ts,
         CASE WHEN ss = 0 THEN 0.0001 ELSE ss END AS ss
  FROM shares
)
SELECT feature, sum((ss - ts) * ln(ss / ts)) AS psi, count(*) AS codes
FROM floored
GROUP BY feature
