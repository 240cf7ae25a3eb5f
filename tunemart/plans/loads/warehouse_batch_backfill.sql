WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
users AS (
    SELECT user_id, gender, state AS registration_state FROM listen_events
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY msg_offset) = 1
),
places AS (SELECT DISTINCT city, zip, state, lon, lat FROM page_view_events),
first_views AS (
    SELECT session_id, item_in_session, page FROM page_view_events
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
)
SELECT session_id, item_in_session, ts, user_id, duration, artist, song, users.gender,
       registration_state, places.city, places.state,
       CASE WHEN floor(ts / 1000) IN (SELECT floor(ts / 1000) FROM page_view_events)
            THEN hour(epoch_ms(ts))::INT END AS hour,
       page
FROM plays
LEFT JOIN users USING (user_id)
LEFT JOIN first_views USING (session_id, item_in_session)
LEFT JOIN places
    ON (places.city, places.zip, places.state, places.lon, places.lat)
       IS NOT DISTINCT FROM (plays.city, plays.zip, plays.state, plays.lon, plays.lat)
