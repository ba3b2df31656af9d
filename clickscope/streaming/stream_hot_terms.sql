WITH t AS (SELECT try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t, search_keyword AS term FROM user_visit_action WHERE search_keyword <> ''),
w AS (SELECT term, make_timestamp((epoch(t)::BIGINT // 10 * 10 - k * 10) * 1000000) AS window_start
      FROM t, range(0, 6) r(k) WHERE t IS NOT NULL)
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, term, count(*) AS term_count FROM w GROUP BY ALL
