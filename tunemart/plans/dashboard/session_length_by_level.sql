WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
lengths AS (
    SELECT mode(level ORDER BY level) AS level, count(*) AS plays, sum(duration) AS seconds
    FROM plays
    WHERE user_id IS NOT NULL
    GROUP BY user_id, session_id
)
SELECT level, count(*) AS sessions, avg(plays) AS mean_plays, avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds,
       max(seconds) AS max_seconds
FROM lengths
GROUP BY level
