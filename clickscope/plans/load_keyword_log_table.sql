WITH t AS (SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS t FROM keyword_log),
p AS (SELECT t[1] AS date, t[2] AS keyword, t[3] AS usr FROM t WHERE len(t) = 3)
SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS search_date, keyword, TRY_CAST(usr AS BIGINT) AS user_id FROM p
WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL AND TRY_CAST(usr AS BIGINT) IS NOT NULL
