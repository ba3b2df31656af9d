SELECT s.*, u.age, u.professional, u.city, u.sex
FROM (SELECT session_id,
       min(user_id) AS user_id,
       coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []) AS search_keywords,
       coalesce(list_sort(list_distinct(list(click_category_id))), []) AS click_category_ids,
       min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS start_time,
       date_diff('second', min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')), max(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS visit_length,
       count(*) AS step_length
FROM user_visit_action 
GROUP BY session_id) s JOIN (SELECT DISTINCT user_id, age, professional, city, sex FROM user_info WHERE user_id IS NOT NULL) u ON s.user_id = u.user_id
