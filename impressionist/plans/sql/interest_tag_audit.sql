WITH rows_ AS (
  SELECT row_number() OVER () AS rid, string_split(interests, ',') AS t
  FROM impression_log WHERE interests IS NOT NULL
),
tokens AS (SELECT rid, unnest(t) AS token FROM rows_)
SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS rows
FROM tokens
WHERE token NOT IN (SELECT tag FROM interest_categories)
GROUP BY token
