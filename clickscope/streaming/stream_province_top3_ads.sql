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
           FROM p WHERE good),
per AS (SELECT date, user_id, ad_id, arrival_batch, count(*) AS n FROM clicks WHERE user_id IS NOT NULL GROUP BY ALL),
run AS (SELECT *, sum(n) OVER (PARTITION BY date, user_id, ad_id ORDER BY arrival_batch) AS running FROM per),
bans AS (SELECT user_id, min(arrival_batch) AS ban_batch FROM run WHERE running >= 100 GROUP BY user_id),
kept AS (SELECT c.* FROM clicks c LEFT JOIN bans b ON c.user_id = b.user_id
         WHERE b.ban_batch IS NULL OR c.arrival_batch <= b.ban_batch),
pa AS (SELECT date, province, ad_id, count(*) AS click_count FROM kept WHERE ad_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY date, province ORDER BY click_count DESC, ad_id) AS rn FROM pa)
SELECT date, province, ad_id, click_count FROM r WHERE rn <= 3
