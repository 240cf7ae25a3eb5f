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
    SELECT topic, count(msg_offset) AS total_rows,
           total_rows - count(session_id) AS null_session,
           total_rows - count(user_id) AS null_user,
           total_rows - count(ts) AS null_ts,
           count(*) FILTER (ts <= registration) AS not_after_registration,
           count(session_id) FILTER (item_in_session IS NOT NULL)
               - count(DISTINCT (session_id, item_in_session))
                 FILTER (session_id IS NOT NULL AND item_in_session IS NOT NULL) AS repeated_event
    FROM topics LEFT JOIN logs USING (topic)
    GROUP BY topic
),
shared AS (
    SELECT topic, session_id FROM logs
    WHERE session_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT user_id) > 1
),
twinned AS (
    SELECT
        EXISTS (
            FROM page_view_events AS v
            WHERE (v.user_id, v.session_id, v.item_in_session)
                  IS NOT DISTINCT FROM (l.user_id, l.session_id, l.item_in_session)
        ) AS has_twin,
        EXISTS (
            FROM page_view_events AS v
            WHERE (v.user_id, v.session_id, v.item_in_session, v.ts)
                  IS NOT DISTINCT FROM (l.user_id, l.session_id, l.item_in_session, l.ts)
        ) AS agrees
    FROM listen_events AS l
),
results AS (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (topic, total_rows)) INTO NAME rule VALUE violations
),
all_results AS (
    SELECT topic, rule, total_rows, violations FROM results
    UNION ALL
    SELECT topic, 'shared_session', total_rows, count(session_id)
    FROM counted LEFT JOIN shared USING (topic) GROUP BY ALL
    UNION ALL
    SELECT 'listen_events', 'no_twin', count(*), count(*) FILTER (NOT has_twin) FROM twinned
    UNION ALL
    SELECT 'listen_events', 'twin_time_differs', count(*), count(*) FILTER (has_twin AND NOT agrees)
    FROM twinned
)
SELECT *, violations = 0 AS passed FROM all_results
