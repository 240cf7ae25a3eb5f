WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
bridged AS (
    SELECT bridge.user_id, session_id, ts, duration, plays.user_id AS listener_id, level,
           epoch_ms(ts)::DATE AS day, floor(ts / 1000)::BIGINT AS second, city, zip, state, lon, lat
    FROM plays
    JOIN (SELECT DISTINCT user_id, session_id, item_in_session FROM page_view_events) AS bridge
        USING (session_id, item_in_session)
    WHERE bridge.user_id IS NOT NULL
),
places AS (
    SELECT user_id, session_id, city, zip, state, lon, lat
    FROM bridged
    GROUP BY user_id, session_id, city, zip, state, lon, lat
    QUALIFY row_number() OVER (
        PARTITION BY user_id, session_id
        ORDER BY count(*) DESC, city NULLS FIRST, zip NULLS FIRST, state NULLS FIRST,
                 lon NULLS FIRST, lat NULLS FIRST
    ) = 1
),
sessions AS (
    SELECT user_id, session_id, min(ts) AS session_start_ts, max(ts) AS session_end_ts,
           sum(duration) AS session_duration,
           mode(listener_id ORDER BY listener_id) AS listener_id,
           mode(level ORDER BY level) AS level, mode(day ORDER BY day) AS main_day,
           mode(second ORDER BY second) AS main_second
    FROM bridged
    GROUP BY user_id, session_id
)
FROM sessions JOIN places USING (user_id, session_id)
