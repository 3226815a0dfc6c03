-- uses: gene_checks
SELECT record_key, file_name, gene_id, exon_ids, exons, sequence FROM gene_checks WHERE ids_match OR n_absent = 0
