SELECT session_id, count(*) AS total_rows,
       count(COLUMNS(* EXCLUDE (msg_offset, arrived_at, session_id))) AS "\0_count"
FROM listen_events
WHERE session_id IS NOT NULL
GROUP BY session_id
