WITH flow AS (SELECT list_filter(list_transform(string_split(coalesce(json_extract_string(task_param, '$.targetPageFlow[0]'), ''), ','), lambda v: TRY_CAST(trim(v) AS BIGINT)), lambda v: v IS NOT NULL) AS pages FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'page' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)),
pairs AS (SELECT lag(page_id) OVER (PARTITION BY session_id ORDER BY t, page_id) AS from_page, page_id AS to_page
  FROM (SELECT session_id, page_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t FROM user_visit_action WHERE date >= coalesce((SELECT json_extract_string(task_param, '$.startDate[0]') FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'page' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)), '0000') AND date <= coalesce((SELECT json_extract_string(task_param, '$.endDate[0]') FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'page' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)), '9999')) WHERE t IS NOT NULL AND page_id IS NOT NULL),
counts AS (SELECT from_page, to_page, count(*) AS n FROM pairs WHERE from_page IS NOT NULL GROUP BY 1, 2),
hops AS (SELECT step, pages[step] AS from_page, pages[step + 1] AS to_page FROM (SELECT pages, unnest(range(1, len(pages))) AS step FROM flow)),
t AS (SELECT h.step, h.from_page, h.to_page, coalesce(c.n, 0) AS n FROM hops h
      LEFT JOIN counts c ON c.from_page = h.from_page AND c.to_page = h.to_page),
sv AS (SELECT count(*) FILTER (WHERE page_id = (SELECT pages[1] FROM flow)) AS s FROM user_visit_action WHERE date >= coalesce((SELECT json_extract_string(task_param, '$.startDate[0]') FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'page' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)), '0000') AND date <= coalesce((SELECT json_extract_string(task_param, '$.endDate[0]') FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'page' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)), '9999')),
r AS (SELECT t.*, CASE WHEN step = 1 THEN (SELECT s FROM sv) ELSE lag(n) OVER (ORDER BY step) END AS den FROM t)
SELECT (SELECT task_id FROM analysis_task WHERE task_type = 'page' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1) AS task_id, CAST(step AS INTEGER) AS step, CAST(from_page AS BIGINT) AS from_page,
       CAST(to_page AS BIGINT) AS to_page, CAST(n AS BIGINT) AS transition_count, CASE WHEN den = 0 THEN NULL ELSE ((200 * (n) + den) // (2 * den)) / 100.0 END AS conversion_rate FROM r
