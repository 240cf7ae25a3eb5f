SELECT user_id, session_id, count(*) AS event_count,
       coalesce(
           list(item_in_session ORDER BY item_in_session) FILTER (item_in_session IS NOT NULL), []
       ) AS item_numbers
FROM listen_events
WHERE user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY user_id, session_id
