-- uses: scan_gene_file, scan_exon_file
WITH d AS (SELECT DISTINCT record_key, gene_id, unnest(exon_ids) AS exon_id FROM scan_gene_file)
SELECT record_key, gene_id, exon_id FROM d
WHERE NOT EXISTS (SELECT 1 FROM scan_exon_file e WHERE e.gene_id = d.gene_id AND e.exon_id = d.exon_id)
