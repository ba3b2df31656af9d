SELECT pageid, count(*) AS pv FROM news_access WHERE date = '2024-03-15' AND action = 'view' GROUP BY pageid
