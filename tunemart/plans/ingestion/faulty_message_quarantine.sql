WITH messages AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{]') THEN text END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
),
checked AS (
    SELECT *, list_sort(
        list_filter(
            ['ts', 'sessionId', 'itemInSession', 'userId', 'registration', 'status'],
            lambda name: json_type(body -> name) <> 'NULL' AND (
                json_type(body -> name) NOT LIKE '%INT' OR try_cast(body ->> name AS BIGINT) IS NULL
            )
        ) || list_filter(
            ['lon', 'lat', 'duration'],
            lambda name: json_type(body -> name) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        )
    ) AS ill_typed
    FROM messages
),
judged AS (
    SELECT *, CASE
        WHEN topic NOT IN (
            'page_view_events', 'listen_events', 'auth_events', 'status_change_events'
        ) THEN 'unknown_topic'
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
        WHEN body IS NULL THEN 'not_object'
        WHEN len(ill_typed) > 0 THEN 'wrong_type'
    END AS reason
    FROM checked
)
SELECT topic, msg_offset, reason, if(reason = 'wrong_type', ill_typed, []) AS bad_fields,
       coalesce(octet_length(payload), 0) AS payload_bytes
FROM judged
WHERE reason IS NOT NULL
