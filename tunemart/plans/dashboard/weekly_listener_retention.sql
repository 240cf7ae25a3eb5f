WITH activity AS (
    SELECT DISTINCT user_id, date_trunc('week', epoch_ms(ts))::DATE AS week FROM listen_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM activity GROUP BY user_id),
grid AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(week) FROM activity) - cohort_week) // 7))::INT
               AS weeks_later
    FROM cohorts
)
SELECT cohort_week, weeks_later, count(*) AS cohort_users, count(week) AS active_users,
       count(week) / count(*) AS retention
FROM grid
LEFT JOIN activity ON activity.user_id = grid.user_id AND week = cohort_week + 7 * weeks_later
GROUP BY ALL
