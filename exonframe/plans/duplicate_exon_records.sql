-- uses: scan_exon_file
SELECT gene_id, exon_id, CAST(count(*) AS BIGINT) AS n_records, CAST(count(DISTINCT sequence) AS BIGINT) AS n_sequences
FROM scan_exon_file GROUP BY gene_id, exon_id HAVING count(*) >= 2
