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
facts AS (
    SELECT user_id, duration, users.gender,
           CASE WHEN epoch_ms(ts)::DATE IN (SELECT epoch_ms(ts)::DATE FROM page_view_events)
                THEN month(epoch_ms(ts))::INT END AS month
    FROM plays LEFT JOIN users USING (user_id)
)
SELECT ['gender_month', 'gender', 'month', 'total'][1 + grouping(gender, month)] AS grain,
       gender, month, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       sum(duration) AS listening_seconds, avg((duration < 30)::INT) AS skip_rate
FROM facts
GROUP BY CUBE (gender, month)
