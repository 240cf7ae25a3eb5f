WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
rated AS (
    SELECT artist, song, duration,
           avg((duration < 30)::INT) OVER (PARTITION BY artist) AS artist_skip_rate,
           avg((duration < 30)::INT) OVER () AS overall_skip_rate
    FROM plays
)
SELECT artist, song, count(*) AS plays, count(*) FILTER (duration < 30) AS skips,
       avg((duration < 30)::INT) AS skip_rate, artist_skip_rate, overall_skip_rate
FROM rated
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY ALL
