WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
marked AS (SELECT *, ts = min(ts) OVER (PARTITION BY user_id) AS is_first FROM plays)
SELECT epoch_ms(ts)::DATE AS day, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT user_id) FILTER (is_first) AS new_listeners,
       sum(duration) AS listening_seconds, avg((duration < 30)::INT) AS skip_rate,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM marked
GROUP BY ALL
