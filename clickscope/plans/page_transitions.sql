WITH pairs AS (SELECT lag(page_id) OVER (PARTITION BY session_id ORDER BY t, page_id) AS from_page, page_id AS to_page
  FROM (SELECT session_id, page_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t FROM user_visit_action ) WHERE t IS NOT NULL AND page_id IS NOT NULL),
counts AS (SELECT from_page, to_page, count(*) AS n FROM pairs WHERE from_page IS NOT NULL GROUP BY 1, 2)
SELECT CAST(h.step AS INTEGER) AS step, CAST(h.from_page AS BIGINT) AS from_page, CAST(h.to_page AS BIGINT) AS to_page,
       CAST(coalesce(c.n, 0) AS BIGINT) AS transition_count
FROM (SELECT * FROM (VALUES (1, 1, 2), (2, 2, 3), (3, 3, 4), (4, 4, 5)) v(step, from_page, to_page)) h LEFT JOIN counts c ON c.from_page = h.from_page AND c.to_page = h.to_page
