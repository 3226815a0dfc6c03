-- uses: load_valid_genes
SELECT record_key, file_name, gene_id, exon_ids, exons, sequence FROM load_valid_genes
