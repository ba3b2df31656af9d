SELECT user_id, count(*) AS action_count, count(DISTINCT session_id) AS session_count FROM user_visit_action GROUP BY user_id
