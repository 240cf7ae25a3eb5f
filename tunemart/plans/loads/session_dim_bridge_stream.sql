-- Every column but the hashed session_sk.
SELECT session_id, user_id, count(DISTINCT item_in_session) AS bridged_events
FROM page_view_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL
