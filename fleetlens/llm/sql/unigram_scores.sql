WITH texts AS (
    SELECT
        doc_id,
        crc32(doc_id::VARCHAR) % 5 = 1 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (
    -- The empty string, which is no word, stands for the end token.
    SELECT doc_id, held_out, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token FROM texts
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(seen) AS n_known,
    train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (distinct_tokens + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
