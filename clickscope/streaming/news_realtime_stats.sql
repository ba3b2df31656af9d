WITH e AS (SELECT make_timestamp(ts_ms // 5000 * 5000000) AS window_start, userid, action FROM news_access),
u AS (SELECT window_start, userid, count(*) AS n FROM e WHERE action = 'view' GROUP BY ALL),
w AS (SELECT window_start, sum(n)::BIGINT AS page_views, count(*) AS unique_visitors, count(*) FILTER (WHERE n = 1) AS one_view_visitors FROM u GROUP BY ALL),
r AS (SELECT window_start, count(*) AS registrations FROM e WHERE action = 'register' GROUP BY ALL),
a AS (SELECT DISTINCT window_start FROM e)
SELECT a.window_start, a.window_start + INTERVAL 5 SECOND AS window_end,
       coalesce(page_views, 0) AS page_views, coalesce(unique_visitors, 0) AS unique_visitors,
       coalesce(registrations, 0) AS registrations, coalesce(one_view_visitors, 0) AS one_view_visitors
FROM a LEFT JOIN w ON w.window_start = a.window_start LEFT JOIN r ON r.window_start = a.window_start
