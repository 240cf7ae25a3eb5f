-- Every column but event_sk, which may be hashed.
SELECT user_id, item_in_session, session_id, user_agent, page, auth, method, status, level,
       (song IS NOT NULL)::INT AS is_listen_event
FROM page_view_events
WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
