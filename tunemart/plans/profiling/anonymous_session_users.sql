WITH sizes AS (SELECT session_id, user_id, count(*) AS n FROM page_view_events GROUP BY ALL)
SELECT session_id, known.user_id, anonymous.n AS anonymous_rows, known.n AS user_rows,
       anonymous.n * known.n AS pair_count
FROM sizes AS known JOIN sizes AS anonymous USING (session_id)
WHERE known.user_id IS NOT NULL AND anonymous.user_id IS NULL AND pair_count >= 2
