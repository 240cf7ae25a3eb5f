WITH versions AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session, ts ORDER BY msg_offset) = 1
)
SELECT md5(concat_ws('_', session_id, item_in_session)) AS event_sk, user_id,
       md5(concat_ws('_', song, artist)) AS song_sk,
       md5(strftime(epoch_ms(ts), '%Y_%-m_%-d')) AS date_sk,
       md5(strftime(epoch_ms(ts), '%Y_%-m_%-d_%-H_%-M_%-S')) AS date_time_sk,
       level, duration, (duration < 30)::INT AS is_song_skipped, ts AS record_valid_from,
       lead(ts) OVER history AS record_valid_to,
       (lead(ts) OVER history IS NULL)::INT AS is_record_valid
FROM versions
WINDOW history AS (PARTITION BY session_id, item_in_session ORDER BY ts)
