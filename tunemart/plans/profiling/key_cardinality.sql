WITH logs AS (
    SELECT 'page_view_events' AS topic, * FROM page_view_events
    UNION ALL BY NAME SELECT 'listen_events' AS topic, * FROM listen_events
    UNION ALL BY NAME SELECT 'auth_events' AS topic, * FROM auth_events
    UNION ALL BY NAME SELECT 'status_change_events' AS topic, * FROM status_change_events
),
topics(topic) AS (
    VALUES ('page_view_events'), ('listen_events'), ('auth_events'), ('status_change_events')
),
counted AS (
    SELECT topic, count(*) AS total_rows,
           count(DISTINCT (session_id, user_id)) AS "session_user",
           count(DISTINCT (session_id, item_in_session)) AS session_item,
           count(DISTINCT (user_id, session_id, item_in_session)) AS user_session_item
    FROM logs
    GROUP BY topic
),
complete AS (
    SELECT topic, coalesce(COLUMNS(* EXCLUDE (topic)), 0)
    FROM (FROM topics LEFT JOIN counted USING (topic))
)
SELECT topic, candidate, total_rows, distinct_keys, total_rows = distinct_keys AS is_unique
FROM (
    UNPIVOT complete ON COLUMNS(* EXCLUDE (topic, total_rows))
    INTO NAME candidate VALUE distinct_keys
)
