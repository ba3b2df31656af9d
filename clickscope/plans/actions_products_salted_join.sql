SELECT a.session_id, a.action_time, a.click_product_id, p.product_name, p.extend_info FROM user_visit_action a JOIN product_info p ON a.click_product_id = p.product_id
