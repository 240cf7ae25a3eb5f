WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
grid AS (SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS hour FROM range(168))
SELECT weekday, hour, count(ts) AS plays, count(DISTINCT user_id) AS listeners,
       coalesce(sum(duration), 0) AS listening_seconds
FROM grid LEFT JOIN plays ON weekday = isodow(epoch_ms(ts)) AND hour = hour(epoch_ms(ts))
GROUP BY weekday, hour
