-- uses: valid_masked
SELECT record_key, gene_id, mask FROM valid_masked
