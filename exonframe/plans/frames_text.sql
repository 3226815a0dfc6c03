-- uses: split_masked
WITH p AS (
    SELECT record_key, gene_id, split, mask, length(sequence) AS n,
           repeat('X', 10) || translate(sequence, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') || repeat('X', 10) AS padded
    FROM split_masked WHERE length(sequence) > 0
)
SELECT record_key, gene_id, split, CAST(i - 1 AS INTEGER) AS pos,
       substr(padded, CAST(i AS INTEGER), 21) AS frame_text,
       substr(mask, CAST(i AS INTEGER), 1) AS label
FROM (SELECT *, unnest(generate_series(1, n)) AS i FROM p)
