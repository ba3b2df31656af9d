SELECT pageid, count(DISTINCT coalesce(CAST(userid AS VARCHAR), 'anonymous')) AS uv FROM news_access WHERE date = '2024-03-15' AND action = 'view' GROUP BY pageid
