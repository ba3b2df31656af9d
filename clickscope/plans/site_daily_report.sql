WITH u AS (SELECT date, userid, count(*) FILTER (WHERE action = 'view') AS v, count(*) FILTER (WHERE action = 'register') AS r
           FROM news_access GROUP BY date, userid),
d AS (SELECT date, sum(v)::BIGINT AS page_views, count(*) FILTER (WHERE v > 0) AS unique_visitors, sum(r)::BIGINT AS registrations,
             coalesce(sum(v) FILTER (WHERE userid IS NULL), 0)::BIGINT AS anonymous_views,
             count(*) FILTER (WHERE userid IS NOT NULL AND v = 1) AS one_view_users,
             coalesce(sum(v) FILTER (WHERE userid IS NOT NULL), 0)::BIGINT AS signed_in_views FROM u GROUP BY date)
SELECT date, page_views, unique_visitors, registrations, anonymous_views, CASE WHEN anonymous_views = 0 THEN NULL ELSE ((200 * (registrations) + anonymous_views) // (2 * anonymous_views)) / 100.0 END AS registration_rate,
       one_view_users, signed_in_views, CASE WHEN signed_in_views = 0 THEN NULL ELSE ((200 * (one_view_users) + signed_in_views) // (2 * signed_in_views)) / 100.0 END AS bounce_rate FROM d
