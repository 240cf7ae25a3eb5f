WITH messages AS (
    SELECT topic, msg_offset, epoch_ms(epoch_ms(arrived_at))::DATE AS arrival_day,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{]') THEN text END AS body,
           count(*) AS deliveries
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
    WHERE topic IN ('listen_events', 'page_view_events')
    GROUP BY ALL
),
decoded AS (
    SELECT *,
           CASE WHEN json_type(body, 'ts') LIKE '%INT'
                THEN try_cast(body ->> 'ts' AS BIGINT) END AS ts,
           CASE WHEN json_type(body, 'sessionId') LIKE '%INT'
                THEN try_cast(body ->> 'sessionId' AS BIGINT) END AS session_id,
           CASE WHEN json_type(body, 'itemInSession') LIKE '%INT'
                THEN try_cast(body ->> 'itemInSession' AS BIGINT) END AS item_in_session,
           try_cast((body -> 'duration')::VARCHAR AS DOUBLE) AS duration,
           session_id IS NOT NULL AND item_in_session IS NOT NULL
               AND (topic <> 'listen_events' OR ts IS NOT NULL AND duration IS NOT NULL) AS complete
    FROM messages
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY topic, session_id, item_in_session, complete ORDER BY msg_offset
    ) AS turn
    FROM decoded
)
SELECT topic, arrival_day, sum(deliveries)::BIGINT AS received,
       sum(deliveries - 1)::BIGINT AS redelivered,
       count(*) FILTER (body IS NULL) AS rejected,
       count(*) FILTER (body IS NOT NULL AND NOT complete) AS incomplete,
       count(*) FILTER (complete AND turn > 1) AS repeated,
       count(*) FILTER (complete AND turn = 1) AS stored, 0::BIGINT AS missing
FROM ranked
GROUP BY topic, arrival_day
