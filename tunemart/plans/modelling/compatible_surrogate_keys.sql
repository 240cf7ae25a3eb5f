-- Every column but hash_key, as DuckDB has no Murmur3.
WITH places AS (
    -- Spark writes numbers below 0.001 with an exponent, as in 5.0E-4.
    SELECT city, zip, state, [
        if(x = 0 OR abs(x) >= 0.001, x::VARCHAR,
           split_part(printf('%.14e', x), 'e', 1)::DOUBLE || 'E'
           || split_part(printf('%.14e', x), 'e', 2)::INT)
        FOR x IN [lon, lat]
    ] AS degrees
    FROM page_view_events
),
texts AS (
    SELECT 'song' AS kind, concat_ws('_', song, artist) AS key_text FROM page_view_events
    UNION SELECT 'event', concat_ws('_', session_id, item_in_session) FROM page_view_events
    UNION SELECT 'session', concat_ws('_', user_id, session_id) FROM page_view_events
    UNION SELECT 'location', concat_ws('_', city, zip, state, degrees[1], degrees[2]) FROM places
    UNION SELECT 'date', coalesce(strftime(epoch_ms(ts), '%Y_%-m_%-d'), '') FROM page_view_events
    UNION SELECT 'date_time', coalesce(strftime(epoch_ms(ts), '%Y_%-m_%-d_%-H_%-M_%-S'), '')
          FROM page_view_events
)
SELECT kind, key_text, md5(key_text) AS md5_key FROM texts
