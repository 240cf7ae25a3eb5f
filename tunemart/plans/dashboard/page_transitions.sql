WITH views AS (
    FROM page_view_events
    WHERE ts IS NOT NULL AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
steps AS (
    SELECT page AS from_page, lead(page) OVER items AS to_page, lead(ts) OVER items - ts AS gap
    FROM views
    WHERE page IS NOT NULL
    WINDOW items AS (PARTITION BY session_id ORDER BY item_in_session)
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share, avg(gap) AS mean_gap_ms
FROM steps
GROUP BY from_page, to_page
