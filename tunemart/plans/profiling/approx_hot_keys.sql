WITH texts AS (
    SELECT user_id::VARCHAR AS user_id, session_id::VARCHAR AS session_id, artist, zip
    FROM page_view_events
)
SELECT column_name, column_value, count(*) AS estimated_rows
FROM texts UNPIVOT (column_value FOR column_name IN (user_id, session_id, artist, zip))
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM page_view_events)
