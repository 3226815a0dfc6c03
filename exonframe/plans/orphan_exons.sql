-- uses: scan_gene_file, scan_exon_file
SELECT record_key, exon_id, gene_id, CAST(length(sequence) AS INTEGER) AS exon_length
FROM scan_exon_file e
WHERE NOT EXISTS (SELECT 1 FROM scan_gene_file g WHERE g.gene_id = e.gene_id)
