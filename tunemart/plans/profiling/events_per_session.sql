SELECT session_id, count(*) AS event_count,
       row_number() OVER (ORDER BY count(*) DESC, session_id) AS position
FROM listen_events
WHERE session_id IS NOT NULL
GROUP BY session_id
