SELECT user_id, count(*) AS page_views
FROM page_view_events ANTI JOIN listen_events USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
