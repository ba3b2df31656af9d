WITH prof AS (SELECT k.*, p.product_name, CASE WHEN json_extract_string(TRY_CAST(extend_info AS JSON), '$.product_status') = '0' THEN 'self-operated' ELSE 'third-party' END AS product_status
FROM (SELECT c.area, a.click_product_id AS product_id, count(*) AS click_count,
       string_agg(DISTINCT CAST(c.city_id AS VARCHAR) || ':' || coalesce(c.city_name, 'null'), ',' ORDER BY CAST(c.city_id AS VARCHAR) || ':' || coalesce(c.city_name, 'null')) AS city_infos
FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
WHERE a.click_product_id IS NOT NULL AND a.date >= coalesce((SELECT json_extract_string(task_param, '$.startDate[0]') FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'product' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)), '0000') AND a.date <= coalesce((SELECT json_extract_string(task_param, '$.endDate[0]') FROM analysis_task WHERE task_id = (SELECT task_id FROM analysis_task WHERE task_type = 'product' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1)), '9999')
GROUP BY c.area, a.click_product_id) k JOIN product_info p ON p.product_id = k.product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rn FROM prof)
SELECT (SELECT task_id FROM analysis_task WHERE task_type = 'product' AND coalesce(json_valid(task_param) AND json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT', false) ORDER BY task_status = 'finished' DESC, task_id LIMIT 1) AS task_id, area,
       CASE WHEN area IN ('North', 'East') THEN 'A' WHEN area IN ('South', 'Central') THEN 'B'
            WHEN area IN ('Northwest', 'Southwest') THEN 'C' ELSE 'D' END AS area_level,
       product_id, city_infos, click_count, product_name, product_status FROM r WHERE rn <= 3
