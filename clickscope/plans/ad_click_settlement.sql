WITH s AS (SELECT line, string_split(line, ' ') AS t FROM ad_click_log),
good AS (SELECT line, CAST(make_timestamp(CAST(t[1] AS BIGINT) * 1000) AS DATE) AS date,
                TRY_CAST(t[4] AS BIGINT) AS user_id, TRY_CAST(t[5] AS BIGINT) AS ad_id FROM s
         WHERE len(t) = 5 AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND (t[4] = 'null' OR TRY_CAST(t[4] AS BIGINT) IS NOT NULL)
           AND (t[5] = 'null' OR TRY_CAST(t[5] AS BIGINT) IS NOT NULL)),
frauds AS (SELECT DISTINCT user_id FROM (SELECT date, user_id, ad_id FROM good WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
           GROUP BY 1, 2, 3 HAVING count(DISTINCT line) >= 100))
SELECT date, ad_id, count(*) AS logged_lines, count(*) - count(DISTINCT line) AS redelivered_lines,
       count(DISTINCT line) FILTER (WHERE f.user_id IS NOT NULL) AS fraud_clicks,
       count(DISTINCT line) FILTER (WHERE f.user_id IS NULL) AS billable_clicks
FROM good LEFT JOIN frauds f ON good.user_id = f.user_id GROUP BY 1, 2
