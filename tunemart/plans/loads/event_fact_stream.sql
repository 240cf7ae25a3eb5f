-- Every column but the surrogate keys.
WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
)
SELECT session_id, item_in_session, user_id, ts, level, duration,
       if(lat = lag(lat) OVER history OR lon = lag(lon) OVER history, 0, 1) AS is_moving,
       if(artist = lag(artist) OVER history, 1, 0) AS consecutive_no_song,
       (lag(ts) OVER history IS NULL)::INT AS is_first_listen_event,
       (lead(ts) OVER history IS NULL)::INT AS is_last_listen_event,
       (floor(lead(ts) OVER history / 1000) - floor(ts / 1000))::INT
           AS next_listen_event_time_gap,
       (duration < 30)::INT AS is_song_skipped,
       ts AS record_valid_from, NULL::BIGINT AS record_valid_to, 1 AS is_record_valid
FROM plays
WINDOW history AS (PARTITION BY user_id ORDER BY ts, session_id, item_in_session)
