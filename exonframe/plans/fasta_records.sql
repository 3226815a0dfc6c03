-- Records of both exports: each '>' starts a record, text before a file's first '>' is one too.
WITH l AS (
    SELECT 'genes' AS kind, file_name, line_pos, text FROM gene_lines
    UNION ALL
    SELECT 'exons' AS kind, file_name, line_pos, text FROM exon_lines
),
split AS (
    SELECT kind, file_name, line_pos, string_split(text || chr(10), '>') AS parts FROM l
),
pieces AS (
    SELECT kind, file_name, line_pos, i - 1 AS k, parts[i] AS piece,
           length(array_to_string(parts[1:i - 1], '>')) AS c
    FROM (SELECT *, unnest(generate_series(1, len(parts))) AS i FROM split)
),
line_last AS (
    SELECT kind, file_name, line_pos, max(CASE WHEN k > 0 THEN c END) AS last_c
    FROM pieces GROUP BY kind, file_name, line_pos
),
line_prev AS (
    SELECT kind, file_name, line_pos,
           last_value(CASE WHEN last_c IS NOT NULL THEN line_pos END IGNORE NULLS) OVER w AS prev_p,
           last_value(last_c IGNORE NULLS) OVER w AS prev_c,
           min(line_pos) OVER (PARTITION BY kind, file_name) AS first_pos
    FROM line_last
    WINDOW w AS (PARTITION BY kind, file_name ORDER BY line_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
keyed AS (
    SELECT p.kind, p.file_name, p.line_pos, p.k, p.piece,
           CASE WHEN p.k = 0 THEN coalesce(lp.prev_p, lp.first_pos) ELSE p.line_pos END AS key_p,
           CASE WHEN p.k = 0 THEN coalesce(lp.prev_c, -1) ELSE p.c END AS key_c
    FROM pieces p JOIN line_prev lp USING (kind, file_name, line_pos)
),
recs AS (
    SELECT kind, file_name, key_p, key_c,
           trim(string_agg(piece, '' ORDER BY line_pos, k), {CTL}) AS rec
    FROM keyed GROUP BY kind, file_name, key_p, key_c
)
SELECT kind,
       file_name || ':' || key_p || ':' || key_c AS record_key,
       file_name,
       replace(CASE WHEN strpos(rec, chr(10)) > 0 THEN substr(rec, 1, strpos(rec, chr(10)) - 1) ELSE rec END, chr(13), '') AS header,
       replace(replace(CASE WHEN strpos(rec, chr(10)) > 0 THEN substr(rec, strpos(rec, chr(10)) + 1) ELSE '' END, chr(10), ''), chr(13), '') AS sequence
FROM recs
WHERE rec <> ''
