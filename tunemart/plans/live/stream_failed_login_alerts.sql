WITH failures AS (
    SELECT DISTINCT session_id, item_in_session, ts FROM auth_events
    WHERE success = 'false' AND item_in_session IS NOT NULL
)
SELECT own.session_id, own.item_in_session, own.ts, count(*) AS recent_failures
FROM failures AS own
JOIN failures AS recent
    ON recent.session_id = own.session_id AND recent.ts BETWEEN own.ts - 300000 AND own.ts
GROUP BY ALL
HAVING count(*) >= 3
