WITH rows_ AS (
  SELECT row_number() OVER () AS rid, coalesce(label, false) AS clicked,
         list_distinct(list_transform(string_split(interests, ','), lambda x: upper(trim(x, ' ' || chr(9) || chr(13) || chr(10))))) AS t
  FROM impression_log WHERE interests IS NOT NULL
),
tokens AS (SELECT rid, clicked, unnest(t) AS tag FROM rows_),
counted AS (
  SELECT tag, count(*) AS rows, count(*) FILTER (WHERE clicked) AS clicks
  FROM tokens WHERE tag IN (SELECT tag FROM interest_categories) GROUP BY tag
)
SELECT c.tag, c.category_id, c.tag_name, coalesce(k.rows, 0) AS rows, coalesce(k.clicks, 0) AS clicks,
       k.clicks / nullif(k.rows, 0) AS click_rate
FROM interest_categories c LEFT JOIN counted k USING (tag)
