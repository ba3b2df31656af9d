SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, count(*) AS registrations FROM (SELECT make_timestamp(ts_ms // 5000 * 5000000) AS window_start FROM news_access WHERE action = 'register') GROUP BY window_start
