WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
users AS (
    SELECT user_id, gender, state AS registration_state FROM listen_events
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY msg_offset) = 1
)
SELECT users.gender, registration_state, count(DISTINCT user_id) AS listeners, count(*) AS plays,
       sum(duration) AS listening_seconds,
       count(*) FILTER (state <> registration_state) AS away_plays
FROM plays JOIN users USING (user_id)
GROUP BY ALL
