-- uses: valid_masked
WITH b AS (
    SELECT substr(mask, CAST(i AS INTEGER), 1) AS label,
           translate(substr(sequence, CAST(i AS INTEGER), 1), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol
    FROM (SELECT mask, sequence, unnest(generate_series(1, length(sequence))) AS i FROM valid_masked)
)
SELECT label, symbol, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM b GROUP BY label, symbol
