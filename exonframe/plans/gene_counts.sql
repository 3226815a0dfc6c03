-- uses: load_valid_genes
SELECT CAST(count(*) AS BIGINT) AS n_genes,
       CAST(count(DISTINCT struct_pack(g := gene_id, i := exon_ids, e := exons, s := sequence)) AS BIGINT) AS n_distinct,
       CAST(count(DISTINCT gene_id) AS BIGINT) AS n_gene_ids
FROM load_valid_genes
