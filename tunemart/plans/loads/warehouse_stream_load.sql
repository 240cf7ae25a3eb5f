WITH messages AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{]') THEN text END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
),
decoded AS (
    SELECT topic,
           CASE WHEN json_type(body, 'ts') LIKE '%INT'
                THEN try_cast(body ->> 'ts' AS BIGINT) END AS ts,
           CASE WHEN json_type(body, 'sessionId') LIKE '%INT'
                THEN try_cast(body ->> 'sessionId' AS BIGINT) END AS session_id,
           CASE WHEN json_type(body, 'itemInSession') LIKE '%INT'
                THEN try_cast(body ->> 'itemInSession' AS BIGINT) END AS item_in_session,
           CASE WHEN json_type(body, 'userId') LIKE '%INT'
                THEN try_cast(body ->> 'userId' AS BIGINT) END AS user_id,
           try_cast((body -> 'lon')::VARCHAR AS DOUBLE) AS lon,
           try_cast((body -> 'lat')::VARCHAR AS DOUBLE) AS lat,
           body ->> 'city' AS city,
           body ->> 'zip' AS zip,
           body ->> 'state' AS state,
           body ->> 'artist' AS artist,
           body ->> 'song' AS song,
           try_cast((body -> 'duration')::VARCHAR AS DOUBLE) AS duration
    FROM messages
    WHERE body IS NOT NULL
),
listens AS (FROM decoded WHERE topic = 'listen_events'),
plays AS (FROM listens WHERE duration IS NOT NULL AND ts IS NOT NULL AND session_id IS NOT NULL),
views AS (FROM decoded WHERE topic = 'page_view_events'),
session_views AS (FROM views WHERE session_id IS NOT NULL)
SELECT 'SongDim' AS table_name, count(DISTINCT (artist, song)) AS row_count FROM listens
UNION ALL
SELECT 'UserDim', count(DISTINCT user_id) FROM listens
UNION ALL
SELECT 'EventFact', count(DISTINCT (session_id, item_in_session))
FROM plays WHERE item_in_session IS NOT NULL
UNION ALL
SELECT 'SessionFact', count(DISTINCT (user_id, session_id)) FROM plays WHERE user_id IS NOT NULL
UNION ALL
SELECT 'LocationDim', count(DISTINCT (city, zip, state, lon, lat)) FROM views
UNION ALL
SELECT 'DateDim', count(DISTINCT floor(ts / 86400000)) FROM views
UNION ALL
SELECT 'DateTimeDim', count(DISTINCT floor(ts / 1000)) FROM views
UNION ALL
SELECT 'EventDim', count(DISTINCT (session_id, item_in_session))
FROM session_views WHERE item_in_session IS NOT NULL
UNION ALL
SELECT 'SessionDim', count(DISTINCT (user_id, session_id))
FROM session_views WHERE user_id IS NOT NULL
UNION ALL
SELECT 'EventSessionBridge', count(DISTINCT (user_id, session_id, item_in_session))
FROM session_views WHERE user_id IS NOT NULL AND item_in_session IS NOT NULL
UNION ALL
SELECT 'Rejected', count(*)
FROM messages WHERE body IS NULL AND topic IN ('listen_events', 'page_view_events')
