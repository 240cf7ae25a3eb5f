WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
)
SELECT row_number() OVER (ORDER BY sum(duration) DESC, artist)::INT AS position, artist,
       sum(duration) AS listening_seconds, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT song) AS songs
FROM plays
WHERE artist IS NOT NULL
GROUP BY artist
QUALIFY position <= 20
