WITH v AS (SELECT userid, ts_ms, pageid, lag(ts_ms) OVER w AS before, row_number() OVER w AS place FROM news_access
           WHERE action = 'view' AND userid IS NOT NULL WINDOW w AS (PARTITION BY userid ORDER BY ts_ms, pageid NULLS FIRST)),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR ts_ms - before > 1800000 THEN 1 ELSE 0 END) OVER (PARTITION BY userid ORDER BY place) AS visit FROM v)
SELECT userid, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS page_views,
       (array_agg(pageid ORDER BY place))[1] AS entry_page, (array_agg(pageid ORDER BY place DESC))[1] AS exit_page
FROM n GROUP BY userid, visit
