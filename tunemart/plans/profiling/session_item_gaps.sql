WITH steps AS (
    SELECT session_id, item_in_session AS item,
           lag(item_in_session, 1, -1) OVER (PARTITION BY session_id ORDER BY item_in_session)
               AS previous
    FROM page_view_events
    WHERE session_id IS NOT NULL AND item_in_session >= 0
)
SELECT session_id, previous + 1 AS first_missing, item - 1 AS last_missing,
       item - previous - 1 AS missing_items
FROM steps
WHERE item - previous > 1
