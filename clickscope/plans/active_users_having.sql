SELECT user_id, count(DISTINCT session_id) AS session_count, count(*) AS action_count FROM user_visit_action WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT session_id) >= 10
