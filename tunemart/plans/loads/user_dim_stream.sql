SELECT user_id, first_name, last_name, gender, registration AS registration_ts,
       city AS registration_city, zip AS registration_zip, state AS registration_state,
       lon AS registration_lon, lat AS registration_lat
FROM listen_events
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY msg_offset) = 1
