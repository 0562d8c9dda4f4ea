-- language_model_scores without the trigram model's own columns. The empty word is the end token.
WITH
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS word
    FROM documents JOIN (SELECT doc_id, checksum % 7 = 2 AS held_out FROM {id_checksums}) USING (doc_id)
),
counts AS (SELECT word, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY word),
totals AS (SELECT CAST(coalesce(sum(uses), 0) AS BIGINT) AS train_tokens, count(*) AS words FROM counts)
SELECT
    doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (train_tokens + words + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY ALL
