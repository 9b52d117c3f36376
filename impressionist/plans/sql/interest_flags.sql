WITH tok AS (
  SELECT request_id,
         string_split(coalesce(regexp_replace(interests, 'IAB|-[0-9]*', '', 'g'), 'UNKNOWN'), ',') AS t
  FROM bid_requests
)
SELECT request_id,
       CAST(list_contains(t, '1') AS INTEGER) AS IAB1,
       CAST(list_contains(t, '2') AS INTEGER) AS IAB2,
       CAST(list_contains(t, '3') AS INTEGER) AS IAB3,
       CAST(list_contains(t, '4') AS INTEGER) AS IAB4,
       CAST(list_contains(t, '5') AS INTEGER) AS IAB5,
       CAST(list_contains(t, '6') AS INTEGER) AS IAB6,
       CAST(list_contains(t, '7') AS INTEGER) AS IAB7,
       CAST(list_contains(t, '8') AS INTEGER) AS IAB8,
       CAST(list_contains(t, '9') AS INTEGER) AS IAB9,
       CAST(list_contains(t, '10') AS INTEGER) AS IAB10,
       CAST(list_contains(t, '11') AS INTEGER) AS IAB11,
       CAST(list_contains(t, '12') AS INTEGER) AS IAB12,
       CAST(list_contains(t, '13') AS INTEGER) AS IAB13,
       CAST(list_contains(t, '14') AS INTEGER) AS IAB14,
       CAST(list_contains(t, '15') AS INTEGER) AS IAB15,
       CAST(list_contains(t, '16') AS INTEGER) AS IAB16,
       CAST(list_contains(t, '17') AS INTEGER) AS IAB17,
       CAST(list_contains(t, '18') AS INTEGER) AS IAB18,
       CAST(list_contains(t, '19') AS INTEGER) AS IAB19,
       CAST(list_contains(t, '20') AS INTEGER) AS IAB20,
       CAST(list_contains(t, '21') AS INTEGER) AS IAB21,
       CAST(list_contains(t, '22') AS INTEGER) AS IAB22,
       CAST(list_contains(t, '23') AS INTEGER) AS IAB23,
       CAST(list_contains(t, '24') AS INTEGER) AS IAB24,
       CAST(list_contains(t, '25') AS INTEGER) AS IAB25,
       CAST(list_contains(t, '26') AS INTEGER) AS IAB26
FROM tok
