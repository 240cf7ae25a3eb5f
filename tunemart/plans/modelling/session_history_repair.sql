WITH versions AS (
    SELECT *, record_valid_from * if(record_valid_from < 1e11, 1000, 1) AS valid_from,
           record_valid_to * if(record_valid_to < 1e11, 1000, 1) AS valid_to
    FROM legacy_session_facts
),
survivors AS (
    SELECT *, (session_duration, session_end_ts, session_start_ts, level, primary_s_location,
               user_id, date_sk, date_time_sk) AS content
    FROM versions
    WHERE valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_sk, valid_from
        ORDER BY session_duration DESC, session_end_ts DESC, session_start_ts DESC, level DESC,
                 primary_s_location DESC, user_id DESC, date_sk DESC, date_time_sk DESC
    ) = 1
),
changes AS (
    FROM survivors
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY session_sk ORDER BY valid_from)
)
SELECT session_sk, user_id, date_sk, date_time_sk, session_start_ts, session_end_ts, level,
       session_duration, primary_s_location, valid_from AS record_valid_from,
       lead(valid_from) OVER history AS record_valid_to,
       (lead(valid_from) OVER history IS NULL)::INT AS is_record_valid
FROM changes
WINDOW history AS (PARTITION BY session_sk ORDER BY valid_from)
