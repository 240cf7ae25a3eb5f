WITH sessions AS (
    SELECT session_id, min(ts) AS opened, max(ts) AS closed FROM page_view_events
    WHERE session_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY session_id
),
at_start AS (
    SELECT own.session_id, own.opened, count(*) AS open_sessions
    FROM sessions AS own JOIN sessions AS other ON own.opened BETWEEN other.opened AND other.closed
    GROUP BY ALL
)
SELECT epoch_ms(opened)::DATE AS day, count(*) AS sessions_started,
       max(open_sessions) AS peak_sessions,
       first(opened ORDER BY open_sessions DESC, opened) AS peak_ts
FROM at_start
GROUP BY ALL
