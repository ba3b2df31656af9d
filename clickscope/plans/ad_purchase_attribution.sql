WITH t AS (SELECT line, string_split(line, ' ') AS t FROM (SELECT DISTINCT line FROM ad_click_log)),
clicks AS (SELECT TRY_CAST(t[1] AS BIGINT) AS ms, TRY_CAST(t[4] AS BIGINT) AS user_id, TRY_CAST(t[5] AS BIGINT) AS ad_id FROM t
           WHERE len(t) = 5 AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[4] AS BIGINT) IS NOT NULL AND TRY_CAST(t[5] AS BIGINT) IS NOT NULL),
single AS (SELECT user_id, ms, min(ad_id) AS ad_id FROM clicks GROUP BY ALL),
payments AS (SELECT user_id, CASE WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}')
                                  THEN epoch_ms(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) END AS ms
             FROM (SELECT DISTINCT * FROM user_visit_action WHERE pay_product_ids <> '')),
credited AS (SELECT p.user_id, CASE WHEN p.ms - c.ms <= 86400000 THEN c.ad_id END AS ad_id
             FROM payments p ASOF LEFT JOIN single c ON p.user_id = c.user_id AND p.ms >= c.ms),
shown AS (SELECT ad_id, count(*) AS clicks FROM clicks GROUP BY ad_id UNION ALL SELECT NULL, 0)
SELECT s.ad_id, s.clicks, (SELECT count(*) FROM credited c WHERE c.ad_id IS NOT DISTINCT FROM s.ad_id) AS payments,
       (SELECT count(DISTINCT user_id) FROM credited c WHERE c.ad_id IS NOT DISTINCT FROM s.ad_id) AS buyers
FROM shown s
