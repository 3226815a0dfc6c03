-- uses: valid_masked
SELECT record_key, gene_id,
       CAST(length(sequence) AS BIGINT) AS n_bases,
       CAST(length(mask) - length(replace(mask, '+', '')) AS BIGINT) AS n_exon_bases,
       CAST(len(exons) AS INTEGER) AS n_exons
FROM valid_masked
