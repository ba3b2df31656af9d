WITH a AS (SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t FROM user_visit_action WHERE try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
o AS (SELECT session_id, t, TRY_CAST(trim(unnest(string_split(order_category_ids, ','))) AS BIGINT) AS c FROM a),
p AS (SELECT session_id, t, TRY_CAST(trim(unnest(string_split(pay_category_ids, ','))) AS BIGINT) AS c FROM a),
clicked AS (SELECT session_id, click_category_id AS c, min(t) AS t FROM a WHERE click_category_id IS NOT NULL GROUP BY 1, 2),
ordered AS (SELECT o.session_id, o.c, min(o.t) AS t FROM o JOIN clicked k ON k.session_id = o.session_id AND k.c = o.c AND o.t >= k.t GROUP BY 1, 2),
paid AS (SELECT DISTINCT p.session_id, p.c FROM p JOIN ordered k ON k.session_id = p.session_id AND k.c = p.c AND p.t >= k.t),
n AS (SELECT k.c, count(*) AS clicks, count(o.c) AS orders, count(p.c) AS pays FROM clicked k
      LEFT JOIN ordered o ON o.session_id = k.session_id AND o.c = k.c LEFT JOIN paid p ON p.session_id = k.session_id AND p.c = k.c GROUP BY 1)
SELECT c AS category_id, clicks AS clicked_sessions, orders AS ordered_sessions, pays AS paid_sessions,
       ((200 * orders + clicks) // (2 * clicks)) / 100.0 AS order_rate,
       CASE WHEN orders > 0 THEN ((200 * pays + orders) // (2 * orders)) / 100.0 END AS pay_rate FROM n
