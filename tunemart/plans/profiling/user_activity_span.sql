WITH logs AS (
    SELECT 'page_view_events' AS topic, * FROM page_view_events
    UNION ALL BY NAME SELECT 'listen_events' AS topic, * FROM listen_events
    UNION ALL BY NAME SELECT 'auth_events' AS topic, * FROM auth_events
    UNION ALL BY NAME SELECT 'status_change_events' AS topic, * FROM status_change_events
)
SELECT topic, user_id, epoch_ms(min(ts)) AS first_event, epoch_ms(max(ts)) AS last_event,
       epoch_ms(min(registration)) AS first_registration
FROM logs
WHERE user_id IS NOT NULL
GROUP BY topic, user_id
UNION ALL
SELECT topic, NULL, epoch_ms(min(ts)), epoch_ms(max(ts)), epoch_ms(min(registration))
FROM logs
GROUP BY topic
