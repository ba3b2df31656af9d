WITH f AS (SELECT string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM device_log),
p AS (SELECT len(f) = 4 AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL AND lower(trim(f[2])) <> ''
             AND TRY_CAST(trim(f[3]) AS BIGINT) >= 0 AND TRY_CAST(trim(f[4]) AS BIGINT) >= 0 AS valid,
             TRY_CAST(trim(f[1]) AS BIGINT) AS ms, lower(trim(f[2])) AS device_id,
             TRY_CAST(trim(f[3]) AS BIGINT) AS up, TRY_CAST(trim(f[4]) AS BIGINT) AS down FROM f)
SELECT count(*) FILTER (WHERE coalesce(valid, false)) AS valid_lines, count(*) FILTER (WHERE NOT coalesce(valid, false)) AS skipped_lines,
       coalesce(sum(up) FILTER (WHERE valid), 0)::BIGINT AS up_total, coalesce(sum(down) FILTER (WHERE valid), 0)::BIGINT AS down_total FROM p
