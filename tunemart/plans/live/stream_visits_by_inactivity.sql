WITH marked AS (
    SELECT user_id, session_id, ts,
           ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS after_silence
    FROM (SELECT DISTINCT * FROM page_view_events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM marked
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS page_views,
       count(DISTINCT session_id) AS session_ids
FROM numbered
GROUP BY user_id, visit
