WITH publications(publication) AS (VALUES (1), (2)),
plays AS (
    FROM publications JOIN listen_events
      ON publication = 2 OR coalesce(msg_offset < (
          SELECT min(msg_offset) FROM listen_events
          WHERE epoch_ms(arrived_at) >= epoch_ms(TIMESTAMP '2024-02-01')), true)
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY publication, session_id, item_in_session ORDER BY msg_offset
    ) = 1
),
marked AS (
    SELECT * EXCLUDE (user_id), lead(ts) OVER (
        PARTITION BY publication, user_id ORDER BY ts, session_id, item_in_session
    ) IS NULL AS is_last
    FROM plays
),
bridge AS (
    SELECT DISTINCT publication, user_id, session_id, item_in_session
    FROM publications JOIN page_view_events
      ON publication = 2 OR coalesce(msg_offset < (
          SELECT min(msg_offset) FROM page_view_events
          WHERE epoch_ms(arrived_at) >= epoch_ms(TIMESTAMP '2024-02-01')), true)
    WHERE user_id IS NOT NULL
)
SELECT publication, user_id, session_id, min(ts) AS session_start_ts, max(ts) AS session_end_ts,
       sum(duration) AS session_duration, count(*) AS plays, count(DISTINCT artist) AS artists,
       count(*) FILTER (is_last) AS last_plays
FROM marked JOIN bridge USING (publication, session_id, item_in_session)
GROUP BY ALL
