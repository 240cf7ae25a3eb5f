WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
)
SELECT ['state_level', 'state', 'level', 'total'][1 + grouping(state, level)] AS grain,
       state, level, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       sum(duration) AS listening_seconds, avg((duration < 30)::INT) AS skip_rate
FROM plays
GROUP BY CUBE (state, level)
