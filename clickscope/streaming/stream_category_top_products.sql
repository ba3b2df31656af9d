WITH t AS (SELECT try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t, click_category_id AS category_id, click_product_id AS product_id FROM user_visit_action
           WHERE click_category_id IS NOT NULL AND click_product_id IS NOT NULL),
w AS (SELECT category_id, product_id, make_timestamp((epoch(t)::BIGINT // 10 * 10 - k * 10) * 1000000) AS window_start
      FROM t, range(0, 6) r(k) WHERE t IS NOT NULL),
c AS (SELECT window_start, category_id, product_id, count(*) AS click_count FROM w GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start, category_id ORDER BY click_count DESC, product_id) AS INTEGER) AS rank FROM c)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, category_id, rank, product_id, click_count FROM r WHERE rank <= 3
