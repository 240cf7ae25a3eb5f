WITH RECURSIVE plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
steps AS (
    SELECT artist, lead(artist) OVER (PARTITION BY session_id ORDER BY item_in_session) AS target
    FROM plays
    WHERE artist IS NOT NULL
),
edges AS (
    SELECT artist, target, count(*) / sum(count(*)) OVER (PARTITION BY artist) AS share
    FROM steps
    WHERE artist <> target
    GROUP BY artist, target
),
artists AS (SELECT artist, count(*) OVER () AS n FROM steps GROUP BY artist),
scores(iteration, artist, n, score) AS (
    SELECT 0, artist, n, 1 / n FROM artists
    UNION ALL
    SELECT iteration + 1, artist, n, 0.15 / n + 0.85 * (
        coalesce(received, 0)
        + (SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN edges USING (artist)) / n
    )
    FROM scores
    LEFT JOIN (
        SELECT target AS artist, sum(score * share) AS received
        FROM scores JOIN edges USING (artist)
        GROUP BY target
    ) USING (artist)
    WHERE iteration < 20
)
SELECT artist, score FROM scores WHERE iteration = 20
