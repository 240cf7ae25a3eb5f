WITH RECURSIVE runs(run, run_time) AS (
    VALUES (1, epoch_ms(TIMESTAMP '2024-02-01')), (2, epoch_ms(TIMESTAMP '2024-02-02')),
           (3, epoch_ms(TIMESTAMP '2024-03-10')), (4, epoch_ms(TIMESTAMP '2024-04-01'))
),
listens AS (
    FROM runs JOIN listen_events ON epoch_ms(arrived_at) < run_time OR run = 4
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
    FROM runs JOIN page_view_events ON epoch_ms(arrived_at) < run_time OR run = 4
    WHERE user_id IS NOT NULL
),
rolled_up AS (
    SELECT run, user_id, session_id, min(ts) AS session_start_ts, max(ts) AS session_end_ts,
           mode(level ORDER BY level) AS level, sum(duration) AS session_duration,
           run_time AS record_valid_from
    FROM plays JOIN bridge USING (run, session_id, item_in_session)
    GROUP BY run, run_time, user_id, session_id
),
-- Each session's candidate versions in turn; a run offers its placeholder before its roll-up.
offers AS MATERIALIZED (
    SELECT 2 * run AS turn, * EXCLUDE (run) FROM placeholders
    UNION ALL
    SELECT 2 * run + 1, * EXCLUDE (run) FROM rolled_up
),
versions AS (
    (FROM offers QUALIFY turn = min(turn) OVER (PARTITION BY user_id, session_id))
    UNION ALL
    SELECT fresh.*
    FROM offers AS fresh JOIN versions AS stored USING (user_id, session_id)
    WHERE fresh.turn % 2 = 1 AND fresh.turn > stored.turn
      AND stored.record_valid_from < fresh.record_valid_from
      AND (stored.session_start_ts IS DISTINCT FROM fresh.session_start_ts
           OR stored.session_end_ts IS DISTINCT FROM fresh.session_end_ts
           OR stored.level IS DISTINCT FROM fresh.level
           OR abs(stored.session_duration - fresh.session_duration) > 0.001)
    QUALIFY fresh.turn = min(fresh.turn) OVER (PARTITION BY fresh.user_id, fresh.session_id)
)
SELECT * EXCLUDE (turn),
       lead(record_valid_from) OVER history AS record_valid_to,
       (lead(record_valid_from) OVER history IS NULL)::INT AS is_record_valid
FROM versions
WINDOW history AS (PARTITION BY user_id, session_id ORDER BY record_valid_from)
