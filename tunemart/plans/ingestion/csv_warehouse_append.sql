SELECT artist, song, min(if(arrived_at < TIMESTAMPTZ '2024-02-01 00:00:00+00', 1, 2)) AS load_no
FROM listen_events
GROUP BY ALL
