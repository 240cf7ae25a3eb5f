WITH runs(run, run_time) AS (
    VALUES (1, epoch_ms(TIMESTAMP '2024-02-01')), (2, epoch_ms(TIMESTAMP '2024-04-01'))
),
listens AS (
    FROM runs JOIN listen_events ON epoch_ms(arrived_at) < run_time
    WHERE duration IS NOT NULL AND ts IS NOT NULL
),
placeholders AS (
    SELECT run, user_id, session_id, NULL::BIGINT AS session_start_ts,
           NULL::BIGINT AS session_end_ts, level, 0::DOUBLE AS session_duration,
           ts AS record_valid_from
    FROM listens
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, user_id, session_id ORDER BY msg_offset) = 1
),
plays AS (
    SELECT * EXCLUDE (user_id) FROM listens
    QUALIFY row_number() OVER (
        PARTITION BY run, session_id, item_in_session ORDER BY msg_offset
    ) = 1
),
bridge AS (
    SELECT DISTINCT run, user_id, session_id, item_in_session
    FROM runs JOIN page_view_events ON epoch_ms(arrived_at) < run_time
    WHERE user_id IS NOT NULL
),
rolled_up AS (
    SELECT run, user_id, session_id, min(ts) AS session_start_ts, max(ts) AS session_end_ts,
           mode(level ORDER BY level) AS level, sum(duration) AS session_duration,
           run_time AS record_valid_from
    FROM plays JOIN bridge USING (run, session_id, item_in_session)
    GROUP BY run, run_time, user_id, session_id
),
before_first AS (FROM placeholders WHERE run = 1),
after_first AS (
    FROM before_first
    UNION ALL
    SELECT fresh.*
    FROM rolled_up AS fresh LEFT JOIN before_first AS stored USING (user_id, session_id)
    WHERE fresh.run = 1 AND coalesce(stored.record_valid_from < fresh.record_valid_from, true)
),
before_second AS (
    FROM after_first
    UNION ALL
    FROM placeholders ANTI JOIN after_first USING (user_id, session_id) WHERE run = 2
),
open_versions AS (
    FROM before_second
    QUALIFY record_valid_from = max(record_valid_from) OVER (PARTITION BY user_id, session_id)
),
after_second AS (
    FROM before_second
    UNION ALL
    SELECT fresh.*
    FROM rolled_up AS fresh LEFT JOIN open_versions AS stored USING (user_id, session_id)
    WHERE fresh.run = 2
      AND coalesce(stored.record_valid_from < fresh.record_valid_from, true)
      AND (stored.session_start_ts IS DISTINCT FROM fresh.session_start_ts
           OR stored.session_end_ts IS DISTINCT FROM fresh.session_end_ts
           OR stored.level IS DISTINCT FROM fresh.level
           OR abs(stored.session_duration - fresh.session_duration) > 0.001)
)
SELECT * EXCLUDE (run),
       lead(record_valid_from) OVER history AS record_valid_to,
       (lead(record_valid_from) OVER history IS NULL)::INT AS is_record_valid
FROM after_second
WINDOW history AS (PARTITION BY user_id, session_id ORDER BY record_valid_from)
