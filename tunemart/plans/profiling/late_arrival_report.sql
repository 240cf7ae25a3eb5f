WITH logs AS (
    SELECT 'page_view_events' AS topic, * FROM page_view_events
    UNION ALL BY NAME SELECT 'listen_events' AS topic, * FROM listen_events
    UNION ALL BY NAME SELECT 'auth_events' AS topic, * FROM auth_events
    UNION ALL BY NAME SELECT 'status_change_events' AS topic, * FROM status_change_events
),
messages AS (SELECT DISTINCT topic, msg_offset, arrived_at, ts FROM logs WHERE ts IS NOT NULL),
measured AS (
    SELECT *, greatest(0, max(ts) OVER (
        PARTITION BY topic ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - ts) AS lateness
    FROM messages
)
SELECT topic, epoch_ms(epoch_ms(arrived_at))::DATE AS arrival_day, count(*) AS messages,
       count(*) FILTER (lateness > 0) AS out_of_order,
       count(*) FILTER (lateness >= 120000) AS late, max(lateness) AS max_lateness_ms
FROM measured
GROUP BY ALL
