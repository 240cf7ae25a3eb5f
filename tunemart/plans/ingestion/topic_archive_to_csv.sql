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
           body ->> 'city' AS city,
           body ->> 'zip' AS zip,
           body ->> 'userAgent' AS user_agent,
           body ->> 'page' AS page,
           body ->> 'artist' AS artist,
           body ->> 'song' AS song,
           try_cast((body -> 'duration')::VARCHAR AS DOUBLE) AS duration,
           body ->> 'success' AS success
    FROM messages
    WHERE body IS NOT NULL
      AND topic IN ('page_view_events', 'listen_events', 'auth_events', 'status_change_events')
)
SELECT * REPLACE (
    if(topic = 'page_view_events', page, NULL) AS page,
    if(topic IN ('page_view_events', 'listen_events'), artist, NULL) AS artist,
    if(topic IN ('page_view_events', 'listen_events'), song, NULL) AS song,
    if(topic IN ('page_view_events', 'listen_events'), duration, NULL) AS duration,
    if(topic = 'auth_events', success, NULL) AS success
)
FROM decoded
