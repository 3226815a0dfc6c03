-- uses: frames_text
WITH t AS (
    SELECT substr(frame_text, CAST(j AS INTEGER), 1) AS token
    FROM (SELECT frame_text, unnest(generate_series(1, 21)) AS j FROM frames_text WHERE split = 'train')
)
SELECT token, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, token) - 1 AS INTEGER) AS code
FROM t GROUP BY token
