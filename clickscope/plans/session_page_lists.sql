SELECT session_id, coalesce(list_sort(list(page_id) FILTER (WHERE page_id IS NOT NULL)), []) AS pages FROM user_visit_action GROUP BY session_id
