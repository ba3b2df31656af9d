WITH acts AS (SELECT a.* FROM user_visit_action a
WHERE a.date >= coalesce((SELECT json_extract_string(task_param, '$.startDate[0]') FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'session' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)), '0000') AND a.date <= coalesce((SELECT json_extract_string(task_param, '$.endDate[0]') FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'session' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)), '9999')
  AND a.session_id IN (SELECT session_id FROM (SELECT s.*, u.age, u.professional, u.city, u.sex
FROM (SELECT session_id,
       min(user_id) AS user_id,
       coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []) AS search_keywords,
       coalesce(list_sort(list_distinct(list(click_category_id))), []) AS click_category_ids,
       min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS start_time,
       date_diff('second', min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')), max(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS visit_length,
       count(*) AS step_length
FROM user_visit_action WHERE date >= coalesce((SELECT json_extract_string(task_param, '$.startDate[0]') FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'session' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)), '0000') AND date <= coalesce((SELECT json_extract_string(task_param, '$.endDate[0]') FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'session' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)), '9999')
GROUP BY session_id) s JOIN (SELECT DISTINCT user_id, age, professional, city, sex FROM user_info WHERE user_id IS NOT NULL) u ON s.user_id = u.user_id
JOIN (SELECT TRY_CAST(json_extract_string(task_param, '$.startAge[0]') AS INTEGER) AS start_age, TRY_CAST(json_extract_string(task_param, '$.endAge[0]') AS INTEGER) AS end_age, json_extract_string(task_param, '$.sex[0]') AS sex,
       list_filter(list_transform(string_split(coalesce(json_extract_string(task_param, '$.professionals[0]'), ''), ','), lambda v: trim(v)), lambda v: v <> '') AS professionals,
       list_filter(list_transform(string_split(coalesce(json_extract_string(task_param, '$.cities[0]'), ''), ','), lambda v: trim(v)), lambda v: v <> '') AS cities,
       list_filter(list_transform(string_split(coalesce(json_extract_string(task_param, '$.keywords[0]'), ''), ','), lambda v: trim(v)), lambda v: v <> '') AS keywords,
       list_filter(list_transform(string_split(coalesce(json_extract_string(task_param, '$.categoryIds[0]'), ''), ','), lambda v: TRY_CAST(trim(v) AS BIGINT)), lambda v: v IS NOT NULL) AS category_ids
      FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'session' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)) p
  ON (p.start_age IS NULL OR p.end_age IS NULL OR u.age BETWEEN p.start_age AND p.end_age) AND (p.sex IS NULL OR u.sex = p.sex)
 AND (len(p.professionals) = 0 OR list_contains(p.professionals, u.professional)) AND (len(p.cities) = 0 OR list_contains(p.cities, u.city))
 AND (len(p.keywords) = 0 OR list_has_any(s.search_keywords, p.keywords)) AND (len(p.category_ids) = 0 OR list_has_any(s.click_category_ids, p.category_ids))))),
counts AS (SELECT category_id, sum(c) AS click_count, sum(o) AS order_count, sum(p) AS pay_count FROM (
  SELECT click_category_id AS category_id, 1 AS c, 0 AS o, 0 AS p FROM acts WHERE click_category_id IS NOT NULL
  UNION ALL SELECT unnest(list_filter(list_transform(string_split(coalesce(order_category_ids, ''), ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda x: x IS NOT NULL)), 0, 1, 0 FROM acts
  UNION ALL SELECT unnest(list_filter(list_transform(string_split(coalesce(pay_category_ids, ''), ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda x: x IS NOT NULL)), 0, 0, 1 FROM acts
) GROUP BY category_id),
top AS (SELECT category_id FROM counts ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10),
per AS (SELECT click_category_id AS category_id, session_id, count(*) AS click_count
        FROM acts WHERE click_category_id IN (SELECT category_id FROM top) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn FROM per)
SELECT (SELECT task_id FROM analysis_task WHERE task_type = 'session' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1) AS task_id, category_id, session_id, click_count FROM ranked WHERE rn <= 10
