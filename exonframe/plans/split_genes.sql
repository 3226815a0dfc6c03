-- uses: split_masked
SELECT record_key, gene_id, split FROM split_masked
