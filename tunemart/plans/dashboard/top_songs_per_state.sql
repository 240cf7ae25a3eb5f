WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
)
SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, artist, song)::INT AS position,
       artist, song, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM plays
WHERE state IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY state, artist, song
QUALIFY position <= 5
