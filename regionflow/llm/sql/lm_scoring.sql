-- The token counts and the unigram score. A space stands for the end of a text.
WITH tokens AS (
    SELECT doc_id,
           -- CRC-32 of the id's digits, bit by bit.
           xor(list_reduce(
               flatten([[ascii(c)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR c IN split(doc_id::TEXT, '')]),
               lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
               4294967295), 4294967295) % 7 = 2 AS held_out,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+') || [' '] AS own
    FROM documents
), counted AS (
    SELECT *, count(*) FILTER (NOT held_out) OVER (PARTITION BY token) AS c
    FROM (SELECT doc_id, held_out, unnest(own) AS token FROM tokens)
), totals AS (
    SELECT count(*) AS n, count(DISTINCT token) AS v FROM counted WHERE NOT held_out
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (c > 0) AS n_known,
       (SELECT n FROM totals) AS train_tokens,
       sum(log10((c + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM counted
GROUP BY doc_id, held_out
