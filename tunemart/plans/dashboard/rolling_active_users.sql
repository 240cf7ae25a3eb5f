WITH activity AS (
    SELECT DISTINCT user_id, epoch_ms(ts)::DATE AS active_on FROM page_view_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(active_on), max(active_on), INTERVAL 1 DAY))::DATE AS day
    FROM activity
)
SELECT day, count(DISTINCT user_id) FILTER (active_on = day) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar LEFT JOIN activity ON active_on BETWEEN day - 27 AND day
GROUP BY day
