WITH messages AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{]') THEN text END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
),
decoded AS (
    SELECT topic, msg_offset,
           body ->> 'page' AS page,
           body ->> 'method' AS method,
           CASE WHEN json_type(body, 'status') LIKE '%INT'
                THEN try_cast(body ->> 'status' AS INT) END AS status,
           body ->> 'artist' AS artist,
           body ->> 'song' AS song,
           try_cast((body -> 'duration')::VARCHAR AS DOUBLE) AS duration,
           CASE WHEN json_type(body, 'ts') LIKE '%INT'
                THEN try_cast(body ->> 'ts' AS BIGINT) END AS ts,
           CASE WHEN json_type(body, 'sessionId') LIKE '%INT'
                THEN try_cast(body ->> 'sessionId' AS BIGINT) END AS session_id,
           body ->> 'auth' AS auth,
           body ->> 'level' AS level,
           CASE WHEN json_type(body, 'itemInSession') LIKE '%INT'
                THEN try_cast(body ->> 'itemInSession' AS BIGINT) END AS item_in_session,
           body ->> 'city' AS city,
           body ->> 'zip' AS zip,
           body ->> 'state' AS state,
           body ->> 'userAgent' AS user_agent,
           try_cast((body -> 'lon')::VARCHAR AS DOUBLE) AS lon,
           try_cast((body -> 'lat')::VARCHAR AS DOUBLE) AS lat,
           CASE WHEN json_type(body, 'userId') LIKE '%INT'
                THEN try_cast(body ->> 'userId' AS BIGINT) END AS user_id,
           body ->> 'lastName' AS last_name,
           body ->> 'firstName' AS first_name,
           body ->> 'gender' AS gender,
           CASE WHEN json_type(body, 'registration') LIKE '%INT'
                THEN try_cast(body ->> 'registration' AS BIGINT) END AS registration,
           body ->> 'success' AS success
    FROM messages
    WHERE body IS NOT NULL
      AND topic IN ('page_view_events', 'listen_events', 'auth_events', 'status_change_events')
)
SELECT * REPLACE (
    if(topic = 'page_view_events', page, NULL) AS page,
    if(topic = 'page_view_events', method, NULL) AS method,
    if(topic = 'page_view_events', status, NULL) AS status,
    if(topic IN ('page_view_events', 'listen_events'), artist, NULL) AS artist,
    if(topic IN ('page_view_events', 'listen_events'), song, NULL) AS song,
    if(topic IN ('page_view_events', 'listen_events'), duration, NULL) AS duration,
    if(topic <> 'auth_events', auth, NULL) AS auth,
    if(topic = 'auth_events', success, NULL) AS success
)
FROM decoded
