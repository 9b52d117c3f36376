WITH s AS (SELECT CASE WHEN "timestamp" IS NULL THEN 'null'
            WHEN "timestamp" = 0 THEN 'zero'
            WHEN "timestamp" >= 100000000000 THEN 'milliseconds'
            WHEN "timestamp" >= 1788220800 AND "timestamp" < 1790812800 THEN 'in_span'
            ELSE 'outside_span' END AS status FROM impression_log),
k(status) AS (VALUES ('null'), ('zero'), ('milliseconds'), ('in_span'), ('outside_span'))
SELECT k.status, count(s.status) AS rows
FROM k LEFT JOIN s USING (status)
GROUP BY k.status
