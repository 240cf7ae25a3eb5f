SELECT user_id, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(sum(duration), 0) AS listening_seconds,
       first(level ORDER BY ts DESC, msg_offset DESC) AS latest_level
FROM (SELECT DISTINCT * FROM listen_events)
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id
