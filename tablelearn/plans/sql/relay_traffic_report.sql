-- Rows, distinct messages, rejected rows and delays by UTC hour of sending, channel and client.
WITH f AS (SELECT *, string_split(payload, ',') AS parts FROM relay_messages),
v AS (
  SELECT *, list_transform(parts, lambda p:
      regexp_full_match(regexp_replace(p, '^\s+|\s+$', '', 'g'), '-?[0-9]+')
      AND TRY_CAST(regexp_replace(p, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL) AS good,
    epoch_us(received_at) - epoch_us(sent_at) AS delay_us
  FROM f
)
SELECT date_trunc('hour', sent_at) AS hour_start, channel, client_no,
       count(*) AS n_rows, count(DISTINCT msg_id) AS n_messages,
       count(*) FILTER (WHERE NOT coalesce(
           ((channel = 'training' AND len(parts) = 3) OR (channel = 'test' AND len(parts) = 4))
           AND list_bool_and(good), false)) AS n_rejected,
       avg(delay_us) / 1e6 AS mean_delay_s, max(delay_us) / 1e6 AS max_delay_s
FROM v GROUP BY ALL
