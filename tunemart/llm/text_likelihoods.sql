-- Every column but score, which comes from the recurrent network.
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
),
-- CRC-32 of the id's digits, one bit at a time.
bits AS (
    SELECT doc_id, flatten([[(ascii(digit) >> bit) & 1 FOR bit IN range(8)]
                            FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits
    FROM documents
),
folds AS (
    SELECT doc_id, xor(4294967295, list_reduce(list_prepend(4294967295, bits),
        lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384))) % 10 = 0 AS held_out
    FROM bits
),
counts AS (
    SELECT token, count(*) AS seen FROM tokens JOIN folds USING (doc_id) WHERE NOT held_out
    GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1)
           / (SELECT coalesce(sum(seen), 0) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
