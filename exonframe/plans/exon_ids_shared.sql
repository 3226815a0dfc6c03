-- uses: scan_exon_file
SELECT exon_id, CAST(count(DISTINCT gene_id) AS BIGINT) AS n_genes,
       list_sort(list(DISTINCT gene_id)) AS gene_ids, CAST(count(*) AS BIGINT) AS n_records
FROM scan_exon_file GROUP BY exon_id HAVING count(DISTINCT gene_id) >= 2
