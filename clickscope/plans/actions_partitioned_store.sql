SELECT * FROM user_visit_action WHERE date BETWEEN '2024-03-10' AND '2024-03-12'
