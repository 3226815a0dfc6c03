-- uses: scan_gene_file, valid_masked
WITH n AS (SELECT file_name, count(*) AS n_genes FROM scan_gene_file GROUP BY file_name),
v AS (
    SELECT file_name, count(*) AS n_valid, sum(length(sequence)) AS nb, sum(length(mask) - length(replace(mask, '+', ''))) AS ne
    FROM valid_masked GROUP BY file_name
)
SELECT f.file_name, f.chromosome,
       CAST(coalesce(n.n_genes, 0) AS BIGINT) AS n_genes,
       CAST(coalesce(v.n_valid, 0) AS BIGINT) AS n_valid_genes,
       CAST(coalesce(v.nb, 0) AS BIGINT) AS n_bases,
       CAST(coalesce(v.ne, 0) AS BIGINT) AS n_exon_bases,
       CASE WHEN coalesce(v.nb, 0) > 0 THEN v.ne / v.nb END AS exon_share
FROM fasta_files f LEFT JOIN n USING (file_name) LEFT JOIN v USING (file_name)
WHERE f.kind = 'genes'
