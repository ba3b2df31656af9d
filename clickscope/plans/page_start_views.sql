SELECT 1::BIGINT AS start_page, count(*) FILTER (WHERE page_id = 1) AS start_views FROM user_visit_action
