SELECT msg_offset, user_id, session_id, ts, registration, registration - ts AS early_by_ms
FROM listen_events
WHERE ts <= registration
