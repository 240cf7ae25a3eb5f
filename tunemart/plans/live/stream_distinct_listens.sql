SELECT DISTINCT * EXCLUDE (msg_offset, arrived_at) FROM listen_events
