SELECT 'impid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "impid" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("impid", ' ' || chr(9) || chr(13) || chr(10)) = '') AS blanks, count(DISTINCT "impid") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'appOrSite' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "appOrSite" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("appOrSite", ' ' || chr(9) || chr(13) || chr(10)) = '') AS blanks, count(DISTINCT "appOrSite") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'bidfloor' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "bidfloor" IS NULL) AS nulls,
       0 AS blanks, count(DISTINCT "bidfloor") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "city" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("city", ' ' || chr(9) || chr(13) || chr(10)) = '') AS blanks, count(DISTINCT "city") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'exchange' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "exchange" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("exchange", ' ' || chr(9) || chr(13) || chr(10)) = '') AS blanks, count(DISTINCT "exchange") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'interests' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "interests" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("interests", ' ' || chr(9) || chr(13) || chr(10)) = '') AS blanks, count(DISTINCT "interests") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'label' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "label" IS NULL) AS nulls,
       0 AS blanks, count(DISTINCT "label") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'media' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "media" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("media", ' ' || chr(9) || chr(13) || chr(10)) = '') AS blanks, count(DISTINCT "media") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'network' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "network" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("network", ' ' || chr(9) || chr(13) || chr(10)) = '') AS blanks, count(DISTINCT "network") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'os' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "os" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("os", ' ' || chr(9) || chr(13) || chr(10)) = '') AS blanks, count(DISTINCT "os") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'publisher' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "publisher" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("publisher", ' ' || chr(9) || chr(13) || chr(10)) = '') AS blanks, count(DISTINCT "publisher") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'size' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "size" IS NULL) AS nulls,
       0 AS blanks, count(DISTINCT "size") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "timestamp" IS NULL) AS nulls,
       0 AS blanks, count(DISTINCT "timestamp") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "type" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("type", ' ' || chr(9) || chr(13) || chr(10)) = '') AS blanks, count(DISTINCT "type") AS distinct_values
FROM impression_log
UNION ALL
SELECT 'user' AS column_name, count(*) AS rows, count(*) FILTER (WHERE "user" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("user", ' ' || chr(9) || chr(13) || chr(10)) = '') AS blanks, count(DISTINCT "user") AS distinct_values
FROM impression_log
