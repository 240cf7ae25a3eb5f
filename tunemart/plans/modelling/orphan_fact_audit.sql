WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
missing AS (
    SELECT 'EventDim' AS missing_from, *
    FROM plays ANTI JOIN page_view_events USING (session_id, item_in_session)
    UNION ALL
    SELECT 'EventSessionBridge', *
    FROM plays ANTI JOIN (FROM page_view_events WHERE user_id IS NOT NULL)
        USING (session_id, item_in_session)
    UNION ALL
    SELECT 'LocationDim', *
    FROM plays AS p ANTI JOIN page_view_events AS v
        ON (p.city, p.zip, p.state, p.lon, p.lat)
           IS NOT DISTINCT FROM (v.city, v.zip, v.state, v.lon, v.lat)
    UNION ALL
    SELECT 'DateDim', *
    FROM plays AS p ANTI JOIN page_view_events AS v ON epoch_ms(p.ts)::DATE = epoch_ms(v.ts)::DATE
    UNION ALL
    SELECT 'DateTimeDim', *
    FROM plays AS p ANTI JOIN page_view_events AS v ON floor(p.ts / 1000) = floor(v.ts / 1000)
    UNION ALL
    SELECT 'UserDim', * FROM plays WHERE user_id IS NULL
)
SELECT session_id, item_in_session, missing_from, ts FROM missing
