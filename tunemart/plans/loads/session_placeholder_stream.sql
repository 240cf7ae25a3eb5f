-- Every column but the surrogate keys.
SELECT user_id, session_id, NULL::BIGINT AS session_start_ts, NULL::BIGINT AS session_end_ts,
       level, 0::DOUBLE AS session_duration, NULL::BIGINT AS primary_s_location,
       ts AS record_valid_from, NULL::BIGINT AS record_valid_to, 1 AS is_record_valid
FROM listen_events
WHERE duration IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY msg_offset) = 1
