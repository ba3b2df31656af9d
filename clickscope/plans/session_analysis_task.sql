SELECT (SELECT task_id FROM analysis_task WHERE task_type = 'session' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1) AS task_id, count(*) AS session_count,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE visit_length BETWEEN 0 AND 3)) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_1s_3s_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6)) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_4s_6s_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9)) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_7s_9s_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30)) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_10s_30s_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60)) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_30s_60s_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180)) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_1m_3m_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600)) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_3m_10m_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800)) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_10m_30m_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE visit_length >= 1801)) + count(*)) // (2 * count(*))) / 100.0 END AS visit_length_30m_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE step_length BETWEEN 1 AND 3)) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_1_3_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE step_length BETWEEN 4 AND 6)) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_4_6_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE step_length BETWEEN 7 AND 9)) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_7_9_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE step_length BETWEEN 10 AND 30)) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_10_30_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE step_length BETWEEN 31 AND 60)) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_30_60_ratio,
       CASE WHEN count(*) = 0 THEN NULL ELSE ((200 * (count(*) FILTER (WHERE step_length >= 61)) + count(*)) // (2 * count(*))) / 100.0 END AS step_length_60_ratio
FROM (SELECT s.*, u.age, u.professional, u.city, u.sex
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
 AND (len(p.keywords) = 0 OR list_has_any(s.search_keywords, p.keywords)) AND (len(p.category_ids) = 0 OR list_has_any(s.click_category_ids, p.category_ids)))
