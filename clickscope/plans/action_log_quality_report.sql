WITH a AS (SELECT *, CASE WHEN regexp_full_match(action_time, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}:\d{2}')
                          THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS acted FROM user_visit_action),
copies AS (SELECT date, sum(n - 1) AS repeated FROM (SELECT date, count(*) AS n FROM user_visit_action GROUP BY date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id) GROUP BY date)
SELECT a.date, count(*) AS row_count, CAST(any_value(c.repeated) AS BIGINT) AS repeated_rows, count(*) FILTER (acted IS NULL) AS unreadable_times,
       count(*) FILTER (CAST(acted AS DATE) < TRY_CAST(a.date AS DATE)) AS late_rows, count(*) FILTER (user_id IS NULL) AS null_users,
       count(*) FILTER (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL)) AS unknown_users,
       count(*) FILTER (click_product_id IS NOT NULL AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_products,
       count(*) FILTER (city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_cities
FROM a JOIN copies c ON a.date = c.date GROUP BY a.date
