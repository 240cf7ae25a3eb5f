WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, session_id, item_in_session)
               AS place,
           row_number() OVER (PARTITION BY user_id, artist ORDER BY ts, session_id, item_in_session)
               AS artist_place
    FROM plays
    WHERE user_id IS NOT NULL
)
SELECT user_id, artist, arg_min(session_id, place) AS session_id,
       arg_min(item_in_session, place) AS item_in_session, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS plays, sum(duration) AS listening_seconds
FROM numbered
WHERE artist IS NOT NULL
GROUP BY user_id, artist, place - artist_place
HAVING count(*) >= 2
