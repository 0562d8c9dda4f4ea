-- The CRC-32 of each document's id as text, worked out bit by bit.
WITH RECURSIVE steps AS (
    SELECT doc_id, CAST(doc_id AS VARCHAR) AS digits, 0 AS done, CAST(4294967295 AS BIGINT) AS state FROM documents
    UNION ALL
    SELECT doc_id, digits, done + 1,
        xor(state >> 1, (xor(state, ascii(digits[done // 8 + 1]) >> (done % 8)) & 1) * 3988292384)
    FROM steps
    WHERE done < 8 * length(digits)
)
SELECT doc_id, xor(state, 4294967295) AS checksum FROM steps WHERE done = 8 * length(digits)
