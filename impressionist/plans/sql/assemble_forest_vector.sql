WITH f AS (
WITH ex AS (SELECT code, exchange_id FROM ad_exchanges WHERE code IS NOT NULL),
md AS (SELECT code, media_id FROM media_sources WHERE code IS NOT NULL),
src AS (SELECT *, string_split(coalesce(regexp_replace(interests, 'IAB|-[0-9]*', '', 'g'), 'UNKNOWN'), ',') AS tok FROM impression_log),
m AS (SELECT avg(bidfloor) AS mean FROM impression_log WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor))
SELECT impid,
       CASE WHEN contains(lower(appOrSite), 'app') THEN 1 WHEN contains(lower(appOrSite), 'site') THEN 2 ELSE 3 END AS appOrSite,
       CASE WHEN "timestamp" IS NULL THEN 5 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 20 THEN 1 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 15 THEN 2 WHEN ((("timestamp" % 86400) + 86400) % 86400) // 3600 >= 10 THEN 3 ELSE 4 END AS "timestamp",
       CASE WHEN size[1] > size[2] THEN 2 WHEN size[1] < size[2] THEN 3 ELSE 0 END AS size,
       CAST(CASE WHEN label = false THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
       CASE WHEN contains(lower(os), 'android') THEN 1 WHEN contains(lower(os), 'ios') THEN 2 WHEN contains(lower(os), 'windows') THEN 3 WHEN contains(lower(os), 'rim') THEN 4 ELSE 0 END AS os,
       CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN m.mean ELSE bidfloor END AS "bidFloor",
       coalesce(publisher, 'N/A') AS publisher,
       coalesce((SELECT min(md.code) FROM md WHERE contains(src.media, md.media_id)), 0) AS media,
       coalesce("user", 'N/A') AS "user",
       tok AS interests,
       CASE WHEN "type" = 'CLICK' THEN 4 WHEN "type" IN ('0', '1', '2', '3') THEN CAST("type" AS INTEGER) ELSE 5 END AS "type",
       coalesce((SELECT min(ex.code) FROM ex WHERE contains(src.exchange, ex.exchange_id)), 0) AS exchange,
       CAST(list_contains(tok, '1') AS INTEGER) AS IAB1,
       CAST(list_contains(tok, '2') AS INTEGER) AS IAB2,
       CAST(list_contains(tok, '3') AS INTEGER) AS IAB3,
       CAST(list_contains(tok, '4') AS INTEGER) AS IAB4,
       CAST(list_contains(tok, '5') AS INTEGER) AS IAB5,
       CAST(list_contains(tok, '6') AS INTEGER) AS IAB6,
       CAST(list_contains(tok, '7') AS INTEGER) AS IAB7,
       CAST(list_contains(tok, '8') AS INTEGER) AS IAB8,
       CAST(list_contains(tok, '9') AS INTEGER) AS IAB9,
       CAST(list_contains(tok, '10') AS INTEGER) AS IAB10,
       CAST(list_contains(tok, '11') AS INTEGER) AS IAB11,
       CAST(list_contains(tok, '12') AS INTEGER) AS IAB12,
       CAST(list_contains(tok, '13') AS INTEGER) AS IAB13,
       CAST(list_contains(tok, '14') AS INTEGER) AS IAB14,
       CAST(list_contains(tok, '15') AS INTEGER) AS IAB15,
       CAST(list_contains(tok, '16') AS INTEGER) AS IAB16,
       CAST(list_contains(tok, '17') AS INTEGER) AS IAB17,
       CAST(list_contains(tok, '18') AS INTEGER) AS IAB18,
       CAST(list_contains(tok, '19') AS INTEGER) AS IAB19,
       CAST(list_contains(tok, '20') AS INTEGER) AS IAB20,
       CAST(list_contains(tok, '21') AS INTEGER) AS IAB21,
       CAST(list_contains(tok, '22') AS INTEGER) AS IAB22,
       CAST(list_contains(tok, '23') AS INTEGER) AS IAB23,
       CAST(list_contains(tok, '24') AS INTEGER) AS IAB24,
       CAST(list_contains(tok, '25') AS INTEGER) AS IAB25,
       CAST(list_contains(tok, '26') AS INTEGER) AS IAB26
FROM src, m
)
SELECT impid, [CAST("appOrSite" AS DOUBLE), CAST("bidFloor" AS DOUBLE), CAST("timestamp" AS DOUBLE), CAST("size" AS DOUBLE), CAST("os" AS DOUBLE), CAST("media" AS DOUBLE), CAST("type" AS DOUBLE), CAST("exchange" AS DOUBLE), CAST("IAB1" AS DOUBLE), CAST("IAB2" AS DOUBLE), CAST("IAB3" AS DOUBLE), CAST("IAB4" AS DOUBLE), CAST("IAB5" AS DOUBLE), CAST("IAB6" AS DOUBLE), CAST("IAB7" AS DOUBLE), CAST("IAB8" AS DOUBLE), CAST("IAB9" AS DOUBLE), CAST("IAB10" AS DOUBLE), CAST("IAB11" AS DOUBLE), CAST("IAB12" AS DOUBLE), CAST("IAB13" AS DOUBLE), CAST("IAB14" AS DOUBLE), CAST("IAB15" AS DOUBLE), CAST("IAB16" AS DOUBLE), CAST("IAB17" AS DOUBLE), CAST("IAB18" AS DOUBLE), CAST("IAB19" AS DOUBLE), CAST("IAB20" AS DOUBLE), CAST("IAB21" AS DOUBLE), CAST("IAB22" AS DOUBLE), CAST("IAB23" AS DOUBLE), CAST("IAB24" AS DOUBLE), CAST("IAB25" AS DOUBLE), CAST("IAB26" AS DOUBLE)] AS features
FROM f
