SELECT DISTINCT l.msg_offset AS listen_offset, v.msg_offset AS view_offset,
       l.ts - v.ts AS ts_difference, v.status
FROM listen_events AS l
LEFT JOIN page_view_events AS v
    ON v.user_id = l.user_id AND v.session_id = l.session_id
   AND v.item_in_session = l.item_in_session AND abs(l.ts - v.ts) <= 120000
WHERE l.ts IS NOT NULL
