WITH logs AS (
    SELECT 'page_view_events' AS topic, * FROM page_view_events
    UNION ALL BY NAME SELECT 'listen_events' AS topic, * FROM listen_events
    UNION ALL BY NAME SELECT 'auth_events' AS topic, * FROM auth_events
    UNION ALL BY NAME SELECT 'status_change_events' AS topic, * FROM status_change_events
)
SELECT topic, user_id, msg_offset, ts, session_id, item_in_session, level, city, zip, state,
       user_agent, lon, lat, last_name, first_name, gender, registration
FROM logs
WHERE user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, user_id ORDER BY ts, msg_offset) = 1
