WITH t AS (SELECT *, try_strptime(date, '%Y-%m-%d') AS d, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS ts FROM user_visit_action)
SELECT CAST(d AS DATE) AS date, user_id, session_id, page_id, ts AS action_time, search_keyword, click_category_id, click_product_id,
       list_filter(list_transform(string_split(coalesce(order_category_ids, ''), ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda x: x IS NOT NULL) AS order_category_ids, list_filter(list_transform(string_split(coalesce(order_product_ids, ''), ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda x: x IS NOT NULL) AS order_product_ids, list_filter(list_transform(string_split(coalesce(pay_category_ids, ''), ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda x: x IS NOT NULL) AS pay_category_ids, list_filter(list_transform(string_split(coalesce(pay_product_ids, ''), ','), lambda x: TRY_CAST(trim(x) AS BIGINT)), lambda x: x IS NOT NULL) AS pay_product_ids, city_id,
       len(list_filter(string_split(coalesce(order_category_ids, ''), ','), lambda x: trim(x) <> '' AND TRY_CAST(trim(x) AS BIGINT) IS NULL)) > 0 OR len(list_filter(string_split(coalesce(order_product_ids, ''), ','), lambda x: trim(x) <> '' AND TRY_CAST(trim(x) AS BIGINT) IS NULL)) > 0 OR len(list_filter(string_split(coalesce(pay_category_ids, ''), ','), lambda x: trim(x) <> '' AND TRY_CAST(trim(x) AS BIGINT) IS NULL)) > 0 OR len(list_filter(string_split(coalesce(pay_product_ids, ''), ','), lambda x: trim(x) <> '' AND TRY_CAST(trim(x) AS BIGINT) IS NULL)) > 0 AS list_flagged
FROM t WHERE d IS NOT NULL AND ts IS NOT NULL
