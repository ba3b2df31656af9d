WITH t AS (SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS t FROM keyword_log),
p AS (SELECT t[1] AS date, t[2] AS keyword, t[3] AS usr FROM t WHERE len(t) = 3),
uv AS (SELECT date, keyword, count(DISTINCT usr) AS uv FROM p GROUP BY date, keyword),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY uv DESC, keyword) AS INTEGER) AS rank FROM uv)
SELECT date, keyword, uv, rank FROM r WHERE rank <= 3
