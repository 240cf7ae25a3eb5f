WITH RECURSIVE members AS (
    SELECT DISTINCT user_id, session_id FROM page_view_events WHERE user_id IS NOT NULL
),
links AS (
    SELECT DISTINCT one.user_id AS reached, other.user_id AS onward
    FROM members AS one JOIN members AS other USING (session_id)
),
reachable(user_id, reached) AS (
    SELECT user_id, user_id FROM members
    UNION
    SELECT user_id, onward FROM reachable JOIN links USING (reached)
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY user_id
