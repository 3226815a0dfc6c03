-- uses: split_masked
SELECT split, CAST(count(*) AS BIGINT) AS n_genes, CAST(count(DISTINCT gene_id) AS BIGINT) AS n_gene_ids,
       CAST(sum(length(sequence)) AS BIGINT) AS n_frames,
       CAST(sum(length(mask) - length(replace(mask, '+', ''))) AS BIGINT) AS n_exon_frames,
       CASE WHEN sum(length(sequence)) > 0 THEN sum(length(mask) - length(replace(mask, '+', ''))) / sum(length(sequence)) END AS exon_share
FROM split_masked GROUP BY split
