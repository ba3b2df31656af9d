SELECT c.area, a.click_product_id AS product_id, count(*) AS click_count,
       string_agg(DISTINCT CAST(c.city_id AS VARCHAR) || ':' || coalesce(c.city_name, 'null'), ',' ORDER BY CAST(c.city_id AS VARCHAR) || ':' || coalesce(c.city_name, 'null')) AS city_infos
FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
WHERE a.click_product_id IS NOT NULL 
GROUP BY c.area, a.click_product_id
