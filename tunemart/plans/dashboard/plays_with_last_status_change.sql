WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
)
SELECT p.session_id, p.item_in_session, p.user_id, p.ts, p.level, c.ts AS change_ts,
       c.level AS level_before, p.ts - c.ts AS ms_since_change
FROM plays AS p LEFT JOIN status_change_events AS c ON c.user_id = p.user_id AND c.ts <= p.ts
QUALIFY row_number() OVER (
    PARTITION BY p.session_id, p.item_in_session ORDER BY c.ts DESC, c.msg_offset DESC
) = 1
