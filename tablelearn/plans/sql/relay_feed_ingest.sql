-- Valid relay messages, one per msg_id from its earliest copy: training x1,x2,x3 and test
-- label,x1,x2,x3 payloads of base-10 64-bit integers, white space around fields ignored.
WITH f AS (
  SELECT *, string_split(payload, ',') AS parts FROM relay_messages
),
v AS (
  SELECT *, list_transform(parts, lambda p: CASE
      WHEN regexp_full_match(regexp_replace(p, '^\s+|\s+$', '', 'g'), '-?[0-9]+')
      THEN TRY_CAST(regexp_replace(p, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS vals
  FROM f
),
ok AS (
  SELECT * FROM v
  WHERE payload IS NOT NULL
    AND ((channel = 'training' AND len(parts) = 3) OR (channel = 'test' AND len(parts) = 4))
    AND len(list_filter(vals, lambda x: x IS NULL)) = 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at, sent_at, channel, payload) AS r FROM ok
)
SELECT msg_id, channel,
       CASE WHEN channel = 'test' THEN vals[1] END AS label,
       CASE WHEN channel = 'test' THEN vals[2] ELSE vals[1] END AS x1,
       CASE WHEN channel = 'test' THEN vals[3] ELSE vals[2] END AS x2,
       CASE WHEN channel = 'test' THEN vals[4] ELSE vals[3] END AS x3,
       sent_at, received_at
FROM ranked WHERE r = 1
