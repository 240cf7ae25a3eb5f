SELECT gender, count(*) AS event_count, count(*) / (SELECT count(*) FROM listen_events) AS share
FROM listen_events
WHERE gender IS NOT NULL
GROUP BY gender
