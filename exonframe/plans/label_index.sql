-- uses: split_masked
WITH c AS (
    SELECT '+' AS label, sum(length(mask) - length(replace(mask, '+', ''))) AS n FROM split_masked WHERE split = 'train'
    UNION ALL
    SELECT '-' AS label, sum(length(replace(mask, '+', ''))) AS n FROM split_masked WHERE split = 'train'
)
SELECT label, CAST(n AS BIGINT) AS n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code
FROM c WHERE n > 0
