-- uses: frames_text
SELECT label, CAST(j - 1 AS INTEGER) AS position, substr(frame_text, CAST(j AS INTEGER), 1) AS token, CAST(count(*) AS BIGINT) AS n
FROM (SELECT label, frame_text, unnest(generate_series(1, 21)) AS j FROM frames_text WHERE split = 'train')
GROUP BY label, j, substr(frame_text, CAST(j AS INTEGER), 1)
