WITH u AS (SELECT user_id, list_sort(list(username)) AS usernames FROM user_info GROUP BY user_id),
b AS (SELECT user_id, list(blocked ORDER BY updated_at) AS decisions FROM user_blocklist GROUP BY user_id)
SELECT coalesce(u.user_id, b.user_id) AS user_id, coalesce(u.usernames, []) AS usernames, coalesce(b.decisions, []) AS decisions
FROM u FULL JOIN b ON u.user_id = b.user_id
