-- uses: scan_gene_file
SELECT gene_id,
       CAST(count(*) AS BIGINT) AS n_records,
       CAST(count(DISTINCT file_name) AS BIGINT) AS n_files,
       CAST(count(DISTINCT struct_pack(i := exon_ids, s := sequence)) AS BIGINT) AS n_variants,
       count(DISTINCT struct_pack(i := exon_ids, s := sequence)) = 1 AS identical,
       list_sort(list(DISTINCT file_name)) AS file_names
FROM scan_gene_file GROUP BY gene_id HAVING count(*) >= 2
