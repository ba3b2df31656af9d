SELECT DATE '2024-03-15' AS report_date, o AS one_view_users, v AS signed_in_views, CASE WHEN v = 0 THEN NULL ELSE ((200 * (o) + v) // (2 * v)) / 100.0 END AS bounce_rate
FROM (SELECT count(*) FILTER (WHERE n = 1) AS o, coalesce(sum(n), 0)::BIGINT AS v
      FROM (SELECT userid, count(*) AS n FROM news_access WHERE date = '2024-03-15' AND action = 'view' AND userid IS NOT NULL GROUP BY userid))
