WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
weekly AS (
    SELECT date_trunc('week', epoch_ms(ts))::DATE AS week_start, artist, song, count(*) AS plays
    FROM plays
    WHERE artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist, song)
               AS position,
           artist, song, plays
    FROM weekly
)
SELECT chart.*, earlier.position AS previous_position, coalesce(earlier.plays, 0) AS previous_plays
FROM ranked AS chart
LEFT JOIN ranked AS earlier
    ON earlier.week_start = chart.week_start - 7
   AND earlier.artist = chart.artist AND earlier.song = chart.song
WHERE chart.position <= 10
