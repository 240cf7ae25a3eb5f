WITH logs AS (
    SELECT 'page_view_events' AS topic, * FROM page_view_events
    UNION ALL BY NAME SELECT 'listen_events' AS topic, * FROM listen_events
    UNION ALL BY NAME SELECT 'auth_events' AS topic, * FROM auth_events
    UNION ALL BY NAME SELECT 'status_change_events' AS topic, * FROM status_change_events
),
busiest AS (
    SELECT user_id, count(*) AS page_views FROM page_view_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    ORDER BY page_views DESC, user_id
    LIMIT 1
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY ts, msg_offset)::INT AS position,
       user_id, page_views, ts, session_id, item_in_session, level
FROM logs JOIN busiest USING (user_id)
WHERE ts IS NOT NULL
QUALIFY position <= 10
