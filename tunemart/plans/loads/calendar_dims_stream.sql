-- Every column but event_time and timestamp_unix, which depend on where batches are cut.
WITH times AS (
    SELECT ts, epoch_ms(ts) AS moment FROM page_view_events WHERE ts IS NOT NULL
)
SELECT 'second' AS grain, floor(ts / 1000)::BIGINT AS calendar_sk,
       year(moment) AS year, month(moment) AS month, day(moment) AS day,
       hour(moment) AS hour, minute(moment) AS minute, second(moment) AS second
FROM times
UNION
SELECT 'day', floor(ts / 86400000)::BIGINT, year(moment), month(moment), day(moment),
       NULL, NULL, NULL
FROM times
