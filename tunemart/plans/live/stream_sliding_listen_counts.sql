WITH windowed AS (
    SELECT level, duration, floor(ts / 900000)::BIGINT - unnest([0, 1, 2, 3]) AS quarter
    FROM (SELECT DISTINCT * FROM listen_events)
    WHERE ts IS NOT NULL AND duration IS NOT NULL
)
SELECT epoch_ms(quarter * 900000) AS window_start, level, count(*) AS messages,
       count(*) FILTER (duration < 30) AS skips, sum(duration) AS listening_seconds
FROM windowed
GROUP BY ALL
