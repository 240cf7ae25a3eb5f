WITH logs AS (
    SELECT 'page_view_events' AS topic, * FROM page_view_events
    UNION ALL BY NAME SELECT 'listen_events' AS topic, * FROM listen_events
    UNION ALL BY NAME SELECT 'auth_events' AS topic, * FROM auth_events
    UNION ALL BY NAME SELECT 'status_change_events' AS topic, * FROM status_change_events
),
topics(topic) AS (
    VALUES ('page_view_events'), ('listen_events'), ('auth_events'), ('status_change_events')
)
SELECT coalesce(topic, 'all') AS topic, count(msg_offset) AS total_rows,
       count(DISTINCT [user_id]) FILTER (msg_offset IS NOT NULL) AS users,
       count(DISTINCT [session_id]) FILTER (msg_offset IS NOT NULL) AS sessions
FROM topics LEFT JOIN logs USING (topic)
GROUP BY ROLLUP (topic)
