SELECT session_id,
       coalesce(list(DISTINCT user_id ORDER BY user_id) FILTER (user_id IS NOT NULL), [])
           AS user_ids,
       count(DISTINCT user_id) = 1 AS has_one_user, bool_or(user_id IS NULL) AS has_anonymous
FROM listen_events
WHERE session_id IS NOT NULL
GROUP BY session_id
