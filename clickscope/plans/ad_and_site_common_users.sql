WITH s AS (SELECT log_offset, recv_ts, line, string_split(line, ' ') AS t FROM ad_click_log),
p AS (SELECT log_offset, recv_ts, line, t,
             len(t) = 5 AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL
             AND (t[4] = 'null' OR TRY_CAST(t[4] AS BIGINT) IS NOT NULL)
             AND (t[5] = 'null' OR TRY_CAST(t[5] AS BIGINT) IS NOT NULL) AS good FROM s),
clicks AS (SELECT log_offset, make_timestamp(epoch_us(recv_ts)) AS recv_ts,
                  make_timestamp(CAST(t[1] AS BIGINT) * 1000) AS event_ts,
                  CAST(make_timestamp(CAST(t[1] AS BIGINT) * 1000) AS DATE) AS date,
                  nullif(t[2], 'null') AS province, nullif(t[3], 'null') AS city,
                  TRY_CAST(nullif(t[4], 'null') AS BIGINT) AS user_id, TRY_CAST(nullif(t[5], 'null') AS BIGINT) AS ad_id,
                  CAST(floor(epoch_ms(recv_ts) / 5000) AS BIGINT) AS arrival_batch
           FROM p WHERE good)
SELECT DISTINCT user_id FROM clicks WHERE user_id IS NOT NULL
INTERSECT SELECT DISTINCT userid FROM news_access WHERE userid IS NOT NULL
