WITH messages AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{]') THEN text END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
),
decoded AS (
    SELECT topic, msg_offset,
           CASE WHEN json_type(body, 'ts') LIKE '%INT'
                THEN try_cast(body ->> 'ts' AS BIGINT) END AS ts,
           CASE WHEN json_type(body, 'sessionId') LIKE '%INT'
                THEN try_cast(body ->> 'sessionId' AS BIGINT) END AS session_id,
           CASE WHEN json_type(body, 'itemInSession') LIKE '%INT'
                THEN try_cast(body ->> 'itemInSession' AS BIGINT) END AS item_in_session,
           CASE WHEN json_type(body, 'userId') LIKE '%INT'
                THEN try_cast(body ->> 'userId' AS BIGINT) END AS user_id,
           try_cast((body -> 'duration')::VARCHAR AS DOUBLE) AS duration
    FROM messages
),
plays AS (
    FROM decoded
    WHERE topic = 'listen_events' AND duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
bridge AS (
    SELECT DISTINCT user_id, session_id, item_in_session
    FROM decoded
    WHERE topic = 'page_view_events' AND user_id IS NOT NULL
),
rolled_up AS (
    SELECT epoch_ms(min(ts))::DATE AS day, sum(duration) AS seconds
    FROM plays JOIN bridge USING (session_id, item_in_session)
    GROUP BY bridge.user_id, session_id
),
session_days AS (
    SELECT day, count(*) AS sessions, avg(seconds) AS mean_session_seconds
    FROM rolled_up
    GROUP BY day
),
play_days AS (
    SELECT epoch_ms(ts)::DATE AS day, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           sum(duration) AS listening_seconds, count(*) FILTER (duration < 30) AS skips
    FROM plays
    GROUP BY ALL
)
SELECT play_days.*, coalesce(sessions, 0) AS sessions, mean_session_seconds
FROM play_days LEFT JOIN session_days USING (day)
