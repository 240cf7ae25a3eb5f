WITH versions AS (
    SELECT *, record_valid_from * if(record_valid_from < 1e11, 1000, 1) AS valid_from,
           record_valid_to * if(record_valid_to < 1e11, 1000, 1) AS valid_to
    FROM legacy_session_facts
),
days AS (SELECT DISTINCT epoch_ms(valid_from)::DATE AS day FROM versions),
standing AS (
    FROM days JOIN versions ON epoch_ms(valid_from)::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, session_sk
        ORDER BY valid_from DESC, session_duration DESC NULLS LAST, session_start_ts DESC NULLS LAST
    ) = 1
)
SELECT day, count(*) AS sessions, count(*) FILTER (session_start_ts IS NULL) AS placeholders,
       coalesce(sum(session_duration), 0) AS listening_seconds
FROM standing
GROUP BY day
