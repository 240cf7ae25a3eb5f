WITH plays AS (
    FROM listen_events
    WHERE duration IS NOT NULL AND ts IS NOT NULL
      AND session_id IS NOT NULL AND item_in_session IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id, item_in_session ORDER BY msg_offset) = 1
),
sides AS (
    SELECT 'play' AS side, * FROM plays
    UNION ALL BY NAME SELECT 'listen' AS side, * FROM listen_events
    UNION ALL BY NAME SELECT 'view' AS side, * FROM page_view_events
),
natural_keys AS (
    -- Adding zero gives -0.0 and 0.0 the same text.
    SELECT side, to_json([artist, song])::VARCHAR AS SongDim, user_id::VARCHAR AS UserDim,
           json_array(city, zip, state, lon + 0, lat + 0)::VARCHAR AS LocationDim,
           floor(ts / 86400000)::VARCHAR AS DateDim, floor(ts / 1000)::VARCHAR AS DateTimeDim,
           session_id || '/' || item_in_session AS EventDim
    FROM sides
),
per_key AS (
    SELECT table_name, bool_or(side = fed_by) AS is_stored, count(*) FILTER (side = 'play') AS facts
    FROM (VALUES ('SongDim', 'listen'), ('UserDim', 'listen'), ('LocationDim', 'view'),
                 ('DateDim', 'view'), ('DateTimeDim', 'view'), ('EventDim', 'view'))
        AS dimensions(table_name, fed_by)
    LEFT JOIN (
        UNPIVOT natural_keys ON COLUMNS(* EXCLUDE (side)) INTO NAME table_name VALUE natural_key
    ) USING (table_name)
    GROUP BY table_name, natural_key
)
SELECT table_name, count(*) FILTER (is_stored) AS row_count, 0::BIGINT AS shared_keys,
       coalesce(sum(facts) FILTER (NOT is_stored), 0)::BIGINT AS orphaned_facts
FROM per_key
GROUP BY table_name
