WITH kept AS (SELECT s.*, u.age, u.professional, u.city, u.sex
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
 AND (len(p.keywords) = 0 OR list_has_any(s.search_keywords, p.keywords)) AND (len(p.category_ids) = 0 OR list_has_any(s.click_category_ids, p.category_ids))),
hours AS (SELECT CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS hour_count
          FROM kept WHERE start_time IS NOT NULL GROUP BY 1, 2),
d AS (SELECT *, sum(hour_count) OVER (PARTITION BY date) AS day_count,
             1000 // (SELECT count(DISTINCT date) FROM hours) AS per_day FROM hours),
q AS (SELECT date, hour, least(hour_count, (hour_count * per_day) // day_count) AS quota FROM d),
r AS (SELECT kept.*, CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour,
             row_number() OVER (PARTITION BY CAST(start_time AS DATE), hour(start_time)
                                ORDER BY md5('17:' || session_id), session_id) AS rn
      FROM kept WHERE start_time IS NOT NULL),
sample AS (SELECT r.* FROM r JOIN q ON r.date = q.date AND r.hour = q.hour WHERE r.rn <= q.quota)
SELECT (SELECT task_id FROM analysis_task WHERE task_type = 'session' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1) AS task_id, session_id, start_time, array_to_string(search_keywords, ',') AS search_keywords,
       array_to_string(list_transform(click_category_ids, lambda x: CAST(x AS VARCHAR)), ',') AS click_category_ids FROM sample
