-- uses: scan_gene_file
SELECT record_key, file_name, gene_id, exon_ids, sequence FROM scan_gene_file
