WITH earliest AS (
    FROM page_view_events
    WHERE user_id IS NOT NULL
    QUALIFY ts = min(ts) OVER (PARTITION BY user_id)
)
SELECT user_id, ts AS first_ts, count(*) AS opening_rows
FROM earliest
WHERE item_in_session = 0
GROUP BY ALL
HAVING count(*) >= 2
