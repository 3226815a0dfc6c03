-- uses: load_genes_with_exons
SELECT *,
       list_sort(list_distinct(list_transform(exons, lambda e: e.exon_id))) = list_sort(list_distinct(exon_ids)) AS ids_match,
       CAST(len(list_filter(exons, lambda e: strpos(sequence, e.sequence) = 0)) AS INTEGER) AS n_absent
FROM load_genes_with_exons
