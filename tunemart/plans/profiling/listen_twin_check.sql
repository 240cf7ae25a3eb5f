WITH listens AS (
    SELECT {user_id: user_id, session_id: session_id, item_in_session: item_in_session} AS twin,
           count(*) AS n, min(ts) AS ts
    FROM listen_events GROUP BY ALL
),
views AS (
    SELECT {user_id: user_id, session_id: session_id, item_in_session: item_in_session} AS twin,
           count(*) AS n, min(ts) AS ts
    FROM page_view_events GROUP BY ALL
)
SELECT unnest(coalesce(l.twin, v.twin)),
       coalesce(l.n, 0) AS listen_rows, coalesce(v.n, 0) AS view_rows,
       CASE WHEN l.n > 1 OR v.n > 1 THEN 'repeated'
            WHEN v.n IS NULL THEN 'no_twin'
            WHEN l.ts IS NOT DISTINCT FROM v.ts THEN 'same_time'
            ELSE 'different_time' END AS verdict,
       CASE WHEN l.n = 1 AND v.n = 1 THEN l.ts - v.ts END AS ts_difference
FROM listens AS l FULL JOIN views AS v ON l.twin IS NOT DISTINCT FROM v.twin
WHERE l.n > 0 OR v.n > 1
