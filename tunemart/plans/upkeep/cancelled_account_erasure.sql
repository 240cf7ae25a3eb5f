WITH plays AS (FROM listen_events WHERE duration IS NOT NULL AND ts IS NOT NULL),
sources(table_name, key, user_id, msg_offset) AS (
    SELECT 'UserDim', [user_id], user_id, msg_offset FROM listen_events
    UNION ALL SELECT 'EventFact', [session_id, item_in_session], user_id, msg_offset FROM plays
    UNION ALL SELECT 'SessionFact', [user_id, session_id], user_id, msg_offset FROM plays
    UNION ALL
    SELECT 'EventDim', [session_id, item_in_session], user_id, msg_offset FROM page_view_events
    UNION ALL SELECT 'SessionDim', [user_id, session_id], user_id, msg_offset FROM page_view_events
    UNION ALL
    SELECT 'EventSessionBridge', [user_id, session_id, item_in_session], user_id, msg_offset
    FROM page_view_events
),
stored AS (
    SELECT table_name, key, coalesce(
        user_id IN (SELECT user_id FROM page_view_events WHERE auth = 'Cancelled'), false
    ) AS is_erased
    FROM sources
    WHERE list_count(key) = len(key)
    QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY msg_offset) = 1
),
names(table_name) AS (
    VALUES ('UserDim'), ('EventFact'), ('SessionFact'), ('EventDim'), ('SessionDim'),
           ('EventSessionBridge')
)
SELECT table_name, count(key) AS rows_before, count(key) FILTER (is_erased) AS rows_erased,
       count(key) FILTER (NOT is_erased) AS rows_after
FROM names LEFT JOIN stored USING (table_name)
GROUP BY table_name
