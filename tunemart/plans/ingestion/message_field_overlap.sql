WITH messages AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{]') THEN text END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
),
objects AS (FROM messages WHERE body IS NOT NULL),
fields AS (
    SELECT topic, arrived_at, unnest(list_distinct(json_keys(body))) AS field_name FROM objects
)
SELECT field_name, list(DISTINCT topic ORDER BY topic) AS topics,
       count(DISTINCT topic) = (SELECT count(DISTINCT topic) FROM objects) AS in_all_topics,
       count(*) AS messages, make_timestamp(epoch_us(min(arrived_at))) AS first_arrived_at
FROM fields
GROUP BY field_name
