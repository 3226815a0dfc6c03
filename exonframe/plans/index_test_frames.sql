-- uses: frames_text, vocabulary
WITH x AS (
    SELECT record_key, pos, gene_id, label, j, substr(frame_text, CAST(j AS INTEGER), 1) AS token
    FROM (SELECT *, unnest(generate_series(1, 21)) AS j FROM frames_text WHERE split = 'test')
)
SELECT record_key, pos, gene_id, label, list(CAST(v.code AS DOUBLE) ORDER BY j) AS indexed_features
FROM x JOIN vocabulary v USING (token)
GROUP BY record_key, pos, gene_id, label
HAVING count(*) = 21
