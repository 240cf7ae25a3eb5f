WITH views AS (
    FROM page_view_events
    WHERE ts IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
marked AS (
    SELECT user_id, level, ts, session_id, item_in_session,
           (level IS DISTINCT FROM lag(level) OVER (
               PARTITION BY user_id ORDER BY ts, session_id, item_in_session
           ))::INT AS changes
    FROM views
    WHERE user_id IS NOT NULL AND level IS NOT NULL
),
numbered AS (
    SELECT *, sum(changes) OVER (
        PARTITION BY user_id ORDER BY ts, session_id, item_in_session
    )::BIGINT AS version
    FROM marked
)
SELECT user_id, version, level, count(*) AS views, min(ts) AS record_valid_from,
       lead(min(ts)) OVER history AS record_valid_to,
       (lead(min(ts)) OVER history IS NULL)::INT AS is_record_valid
FROM numbered
GROUP BY user_id, version, level
WINDOW history AS (PARTITION BY user_id ORDER BY version)
