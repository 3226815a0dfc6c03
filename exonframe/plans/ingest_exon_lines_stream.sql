-- uses: scan_exon_file
SELECT record_key, file_name, exon_id, gene_id, sequence FROM scan_exon_file
