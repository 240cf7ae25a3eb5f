WITH audiences AS (
    SELECT artist, user_id, count(*) OVER (PARTITION BY artist) AS size FROM listen_events
    WHERE artist IS NOT NULL AND user_id IS NOT NULL
    GROUP BY artist, user_id
),
pairs AS (
    SELECT own.artist, other.artist AS other_artist, count(*) AS shared_listeners,
           count(*) / (own.size + other.size - count(*)) AS similarity
    FROM audiences AS own JOIN audiences AS other USING (user_id)
    WHERE own.artist <> other.artist
    GROUP BY own.artist, other.artist, own.size, other.size
    HAVING count(*) >= 2
)
SELECT artist,
       row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, other_artist)::INT
           AS position,
       other_artist, shared_listeners, similarity
FROM pairs
QUALIFY position <= 5
