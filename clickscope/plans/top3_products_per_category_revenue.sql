WITH r AS (SELECT p_partkey AS product, p_type AS category, CAST(sum(floor(l_extendedprice)) AS BIGINT) AS revenue
           FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY p_partkey, p_type),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product) AS INTEGER) AS rank FROM r)
SELECT category, product, revenue, rank FROM k WHERE rank <= 3
