WITH sides AS (
    SELECT 'listen' AS side, * FROM listen_events
    UNION ALL BY NAME
    SELECT 'view' AS side, * EXCLUDE (page, method, status) FROM page_view_events
),
texts AS (
    SELECT COLUMNS(* EXCLUDE (msg_offset, arrived_at))::VARCHAR FROM sides
    QUALIFY row_number() OVER (
        PARTITION BY side, user_id, session_id, item_in_session ORDER BY msg_offset
    ) = 1
),
compared AS (
    SELECT column_name, count(DISTINCT [value]) = 2 AS differs
    FROM texts UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (side, user_id, session_id, item_in_session)))
    )
    GROUP BY column_name, user_id, session_id, item_in_session
    HAVING count(*) = 2
)
SELECT column_name, count(differs) AS twins, count(*) FILTER (differs) AS disagreements
FROM (DESCRIBE listen_events) LEFT JOIN compared USING (column_name)
WHERE column_name NOT IN ('msg_offset', 'arrived_at', 'user_id', 'session_id', 'item_in_session')
GROUP BY column_name
