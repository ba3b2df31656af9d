WITH v AS (SELECT make_timestamp(ts_ms // 5000 * 5000000) AS window_start, pageid, userid FROM news_access WHERE action = 'view'),
u AS (SELECT window_start, userid, count(*) AS n FROM v GROUP BY window_start, userid)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS visitors, count(*) FILTER (WHERE n = 1) AS one_view_visitors FROM u GROUP BY window_start
