WITH v AS (SELECT make_timestamp(ts_ms // 5000 * 5000000) AS window_start, pageid, userid FROM news_access WHERE action = 'view')
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, pageid, count(*) AS pv FROM v GROUP BY window_start, pageid
