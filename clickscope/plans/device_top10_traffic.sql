WITH f AS (SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM device_log),
p AS (SELECT len(f) = 4 AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL AND lower(trim(f[2])) <> ''
             AND TRY_CAST(trim(f[3]) AS BIGINT) >= 0 AND TRY_CAST(trim(f[4]) AS BIGINT) >= 0 AS valid,
             TRY_CAST(trim(f[1]) AS BIGINT) AS ms, lower(trim(f[2])) AS device_id,
             TRY_CAST(trim(f[3]) AS BIGINT) AS up, TRY_CAST(trim(f[4]) AS BIGINT) AS down FROM f),
t AS (SELECT device_id, make_timestamp(min(ms) * 1000) AS first_time, CAST(sum(up) AS BIGINT) AS up_total,
             CAST(sum(down) AS BIGINT) AS down_total FROM p WHERE coalesce(valid, false) GROUP BY device_id)
SELECT CAST(row_number() OVER (ORDER BY up_total DESC, down_total DESC, first_time DESC, device_id) AS INTEGER) AS rank, *
FROM t ORDER BY up_total DESC, down_total DESC, first_time DESC, device_id LIMIT 10
