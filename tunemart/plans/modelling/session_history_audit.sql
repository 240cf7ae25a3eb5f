WITH versions AS (
    SELECT *, record_valid_from * if(record_valid_from < 1e11, 1000, 1) AS valid_from,
           record_valid_to * if(record_valid_to < 1e11, 1000, 1) AS valid_to
    FROM legacy_session_facts
),
chained AS (
    SELECT *, lead(valid_from) OVER (
        PARTITION BY session_sk ORDER BY valid_from NULLS LAST, valid_to NULLS LAST
    ) AS next_from
    FROM versions
)
SELECT session_sk, count(*) AS stored_rows,
       count(*) FILTER (is_record_valid = 1) AS current_rows,
       count(*) FILTER (least(record_valid_from, record_valid_to) < 1e11) AS rows_in_seconds,
       count(*) FILTER (valid_from IS NULL) AS undated_rows,
       count(next_from) FILTER (valid_to IS NULL OR valid_to > next_from) AS overlap_count,
       count(*) FILTER (valid_to < next_from) AS gap_count,
       current_rows = 1 AND rows_in_seconds + undated_rows + overlap_count + gap_count = 0
           AS is_sound
FROM chained
GROUP BY session_sk
