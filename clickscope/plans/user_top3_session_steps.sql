WITH s AS (SELECT session_id,
       min(user_id) AS user_id,
       coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []) AS search_keywords,
       coalesce(list_sort(list_distinct(list(click_category_id))), []) AS click_category_ids,
       min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS start_time,
       date_diff('second', min(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')), max(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))) AS visit_length,
       count(*) AS step_length
FROM user_visit_action 
GROUP BY session_id),
r AS (SELECT user_id, step_length, row_number() OVER (PARTITION BY user_id ORDER BY step_length DESC) AS rn FROM s WHERE user_id IS NOT NULL)
SELECT user_id, list(step_length ORDER BY step_length DESC) AS top_steps FROM r WHERE rn <= 3 GROUP BY user_id
