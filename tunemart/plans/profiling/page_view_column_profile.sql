WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (msg_offset, arrived_at))::VARCHAR
    -- Adding zero gives -0.0 and 0.0 the same text.
    FROM (SELECT * REPLACE (lon + 0 AS lon, lat + 0 AS lat, duration + 0 AS duration)
          FROM page_view_events)
),
cells AS (FROM texts UNPIVOT (value FOR column_name IN (COLUMNS(*)))),
fields AS (
    SELECT column_name, column_name NOT IN ('lon', 'lat', 'duration') AS has_length
    FROM (DESCRIBE page_view_events)
    WHERE column_name NOT IN ('msg_offset', 'arrived_at')
)
SELECT column_name, (SELECT count(*) FROM texts) - count(value) AS null_count,
       (SELECT count(*) FROM texts) > count(value) AS has_nulls,
       count(DISTINCT value) AS distinct_values,
       min(length(value)::INT) FILTER (has_length) AS min_length,
       max(length(value)::INT) FILTER (has_length) AS max_length
FROM fields LEFT JOIN cells USING (column_name)
GROUP BY column_name
