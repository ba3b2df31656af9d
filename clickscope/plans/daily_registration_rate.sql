SELECT DATE '2024-03-15' AS report_date, r AS registrations, a AS anonymous_views, CASE WHEN a = 0 THEN NULL ELSE ((200 * (r) + a) // (2 * a)) / 100.0 END AS registration_rate
FROM (SELECT count(*) FILTER (WHERE action = 'register') AS r, count(*) FILTER (WHERE action = 'view' AND userid IS NULL) AS a
      FROM news_access WHERE date = '2024-03-15')
