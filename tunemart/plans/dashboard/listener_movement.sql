WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
steps AS (
    SELECT user_id, lon, lat, lag(lon, 1, lon) OVER history AS from_lon,
           lag(lat, 1, lat) OVER history AS from_lat
    FROM plays
    WHERE user_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, session_id, item_in_session)
),
measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(lat - from_lat) / 2) ** 2
        + cos(radians(from_lat)) * cos(radians(lat)) * sin(radians(lon - from_lon) / 2) ** 2
    ))) AS km
    FROM steps
)
SELECT user_id, count(*) AS plays, count(*) FILTER (lon <> from_lon OR lat <> from_lat) AS moves,
       count(*) FILTER ((lon = from_lon) <> (lat = from_lat)) AS one_axis_moves,
       sum(km) AS total_km, max(km) AS longest_km
FROM measured
GROUP BY user_id
