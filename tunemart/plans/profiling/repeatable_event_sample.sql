SELECT DISTINCT msg_offset, md5(msg_offset::VARCHAR) AS draw, page, epoch_ms(ts) AS event_time,
       epoch_ms(registration) AS registered_at
FROM page_view_events
ORDER BY draw, msg_offset
LIMIT 3
