-- uses: frames_text, vocabulary
WITH x AS (
    SELECT record_key, gene_id, pos, substr(frame_text, CAST(j AS INTEGER), 1) AS token
    FROM (SELECT *, unnest(generate_series(1, 21)) AS j FROM frames_text WHERE split = 'test')
),
u AS (SELECT *, token NOT IN (SELECT token FROM vocabulary) AS unseen FROM x),
per_frame AS (SELECT record_key, gene_id, pos, bool_or(unseen) AS skipped FROM u GROUP BY record_key, gene_id, pos),
tokens AS (SELECT record_key, list_sort(list(DISTINCT token)) AS unseen_tokens FROM u WHERE unseen GROUP BY record_key)
SELECT p.record_key, p.gene_id, CAST(count(*) AS BIGINT) AS n_frames,
       CAST(count(*) FILTER (WHERE skipped) AS BIGINT) AS n_skipped,
       coalesce(any_value(t.unseen_tokens), []::VARCHAR[]) AS unseen_tokens
FROM per_frame p LEFT JOIN tokens t USING (record_key)
GROUP BY p.record_key, p.gene_id
