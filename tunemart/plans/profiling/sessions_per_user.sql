WITH sizes AS (
    SELECT user_id, session_id, count(*) AS events FROM listen_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, count(*) AS sessions, sum(events)::BIGINT AS event_count,
       max(events) AS largest_session_events
FROM sizes
GROUP BY user_id
