-- Every column but message, whose spelling is up to the JSON writer.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw
    FROM listen_csv_lines
    WHERE line_no <> 1
),
records AS (
    SELECT file_name, line_no, list_transform(
        raw, lambda field: nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
    ) AS f
    FROM split
    WHERE len(raw) = 19 AND array_to_string(raw, ',') = line_text
),
valid AS MATERIALIZED (
    FROM records
    WHERE list_bool_and([
              coalesce(whole ~ '^[+-]?\d+(\.0*)?$', true)
              FOR whole IN [f[4], f[5], f[8], f[15], f[19]]
          ])
      AND list_bool_and([
              coalesce(number ~ '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$', true)
              FOR number IN [f[3], f[13], f[14]]
          ])
)
SELECT file_name, line_no, f[4]::BIGINT AS ts, f[5]::BIGINT AS session_id,
       f[8]::BIGINT AS item_in_session, f[15]::BIGINT AS user_id, f[10] AS zip, f[1] AS artist,
       f[2] AS song, f[3]::DOUBLE AS duration
FROM valid
