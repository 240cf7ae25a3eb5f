SELECT 'page_view_events' AS topic, 'page' AS column_name, page AS column_value,
       count(*) AS row_count
FROM page_view_events GROUP BY page
UNION ALL
SELECT 'page_view_events', 'method', method, count(*) FROM page_view_events GROUP BY method
UNION ALL
SELECT 'listen_events', 'auth', auth, count(*) FROM listen_events GROUP BY auth
UNION ALL
SELECT 'status_change_events', 'auth', auth, count(*) FROM status_change_events GROUP BY auth
