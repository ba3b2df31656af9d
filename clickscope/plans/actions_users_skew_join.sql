SELECT a.session_id, a.action_time, a.page_id, a.user_id, u.username, u.age, u.professional, u.city, u.sex FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
