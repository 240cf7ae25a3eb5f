WITH loads AS (
    SELECT 'earlier' AS load, * FROM listen_events
    WHERE arrived_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
    UNION ALL
    SELECT 'all', * FROM listen_events
),
plays AS (
    FROM loads
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY load, session_id, item_in_session ORDER BY msg_offset
    ) = 1
),
facts AS (
    SELECT load, session_id, item_in_session, user_id,
           if(lat = lag(lat) OVER history OR lon = lag(lon) OVER history, 0, 1) AS is_moving,
           if(artist = lag(artist) OVER history, 1, 0) AS consecutive_no_song,
           (lag(ts) OVER history IS NULL)::INT AS is_first_listen_event,
           (lead(ts) OVER history IS NULL)::INT AS is_last_listen_event,
           (floor(lead(ts) OVER history / 1000) - floor(ts / 1000))::INT
               AS next_listen_event_time_gap
    FROM plays
    WINDOW history AS (PARTITION BY load, user_id ORDER BY ts, session_id, item_in_session)
)
SELECT later.* EXCLUDE (load), earlier.next_listen_event_time_gap AS old_time_gap
FROM facts AS later JOIN facts AS earlier USING (session_id, item_in_session)
WHERE later.load = 'all' AND earlier.load = 'earlier'
  AND (later.is_moving <> earlier.is_moving
       OR later.consecutive_no_song <> earlier.consecutive_no_song
       OR later.is_first_listen_event <> earlier.is_first_listen_event
       OR later.is_last_listen_event <> earlier.is_last_listen_event
       OR later.next_listen_event_time_gap IS DISTINCT FROM earlier.next_listen_event_time_gap)
