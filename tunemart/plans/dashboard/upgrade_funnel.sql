WITH step_1 AS (
    SELECT user_id, min(ts) AS began, min(ts) AS reached FROM listen_events
    WHERE level = 'free' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
step_2 AS (
    SELECT user_id, began, min(ts) AS reached FROM step_1 JOIN page_view_events USING (user_id)
    WHERE page = 'Upgrade' AND ts >= step_1.reached
    GROUP BY ALL
),
step_3 AS (
    SELECT user_id, began, min(ts) AS reached FROM step_2 JOIN status_change_events USING (user_id)
    WHERE level = 'free' AND ts >= step_2.reached
    GROUP BY ALL
),
step_4 AS (
    SELECT user_id, began, min(ts) AS reached FROM step_3 JOIN listen_events USING (user_id)
    WHERE level = 'paid' AND ts >= step_3.reached
    GROUP BY ALL
)
SELECT 1 AS step, count(*) AS users, avg(reached - began) / 1000 AS mean_seconds FROM step_1
UNION ALL SELECT 2, count(*), avg(reached - began) / 1000 FROM step_2
UNION ALL SELECT 3, count(*), avg(reached - began) / 1000 FROM step_3
UNION ALL SELECT 4, count(*), avg(reached - began) / 1000 FROM step_4
