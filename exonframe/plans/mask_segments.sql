-- uses: valid_masked
WITH b AS (
    SELECT record_key, gene_id, i - 1 AS pos, substr(mask, CAST(i AS INTEGER), 1) = '+' AS plus
    FROM (SELECT record_key, gene_id, mask, unnest(generate_series(1, length(mask))) AS i FROM valid_masked)
),
f AS (
    SELECT *, CASE WHEN plus AND NOT coalesce(lag(plus) OVER (PARTITION BY record_key ORDER BY pos), false) THEN 1 ELSE 0 END AS start_flag
    FROM b
),
g AS (SELECT *, sum(start_flag) OVER (PARTITION BY record_key ORDER BY pos) AS seg FROM f)
SELECT record_key, CAST(min(pos) AS INTEGER) AS seg_start, gene_id,
       CAST(max(pos) + 1 AS INTEGER) AS seg_end, CAST(count(*) AS INTEGER) AS seg_length
FROM g WHERE plus GROUP BY record_key, gene_id, seg
