SELECT table_name, column_count,
       if(table_name = 'SongDim', (SELECT count(DISTINCT (artist, song)) FROM listen_events), 0)
           AS row_count
FROM (VALUES ('SongDim', 3), ('UserDim', 10), ('DateDim', 6), ('DateTimeDim', 9),
             ('LocationDim', 6), ('EventDim', 11), ('SessionDim', 3), ('EventSessionBridge', 2),
             ('EventFact', 18), ('SessionFact', 12)) AS declared(table_name, column_count)
