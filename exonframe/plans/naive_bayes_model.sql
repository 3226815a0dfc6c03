-- uses: frames_text, vocabulary, label_index
WITH x AS (
    SELECT f.label, CAST(f.j - 1 AS INTEGER) AS position, v.code AS x
    FROM (SELECT label, frame_text, unnest(generate_series(1, 21)) AS j FROM frames_text WHERE split = 'train') f
    JOIN vocabulary v ON v.token = substr(f.frame_text, CAST(f.j AS INTEGER), 1)
),
s AS (SELECT label, position, sum(x) AS s_cj FROM x GROUP BY label, position),
n AS (SELECT label, count(*) AS n_c FROM frames_text WHERE split = 'train' GROUP BY label),
tot AS (SELECT sum(n_c) AS big_n, count(*) AS k FROM n),
ss AS (SELECT label, sum(s_cj) AS s_c FROM s GROUP BY label)
SELECT li.code AS label_code, s.position, s.label,
       ln((n.n_c + 1) / (tot.big_n + tot.k)) AS log_prior,
       ln((s.s_cj + 1) / (ss.s_c + 21)) AS log_theta
FROM s JOIN n USING (label) JOIN ss USING (label) JOIN label_index li USING (label) CROSS JOIN tot
