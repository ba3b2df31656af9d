WITH days AS (SELECT DISTINCT user_id, CAST(try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day FROM user_visit_action
              WHERE user_id IS NOT NULL AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS cohort_date FROM days GROUP BY 1),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM firsts GROUP BY 1),
active AS (SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, count(*) AS active_users FROM days JOIN firsts USING (user_id) GROUP BY 1, 2)
SELECT cohort_date, day_number, cohort_users, active_users, ((200 * active_users + cohort_users) // (2 * cohort_users)) / 100.0 AS retention_rate
FROM active JOIN sizes USING (cohort_date)
