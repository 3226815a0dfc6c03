-- uses: fasta_records
WITH lines AS (
    SELECT 'genes' AS kind, file_name, count(*) AS n_lines, count(*) FILTER (WHERE suffix(text, chr(13))) AS n_crlf
    FROM gene_lines GROUP BY file_name
    UNION ALL
    SELECT 'exons' AS kind, file_name, count(*), count(*) FILTER (WHERE suffix(text, chr(13)))
    FROM exon_lines GROUP BY file_name
),
recs AS (
    SELECT kind, file_name, count(*) AS n_records,
           count(*) FILTER (WHERE NOT (sequence <> '' AND len(string_split(header, '|')) = 2)) AS n_malformed,
           sum(CASE WHEN sequence <> '' AND len(string_split(header, '|')) = 2 THEN length(sequence) ELSE 0 END) AS n_bases
    FROM fasta_records GROUP BY kind, file_name
)
SELECT f.file_name, f.kind, f.chromosome,
       CAST(coalesce(l.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(l.n_crlf, 0) AS BIGINT) AS n_crlf_lines,
       CAST(coalesce(r.n_records, 0) AS BIGINT) AS n_records,
       CAST(coalesce(r.n_malformed, 0) AS BIGINT) AS n_malformed,
       CAST(coalesce(r.n_bases, 0) AS BIGINT) AS n_bases
FROM fasta_files f
LEFT JOIN lines l ON l.kind = f.kind AND l.file_name = f.file_name
LEFT JOIN recs r ON r.kind = f.kind AND r.file_name = f.file_name
