-- uses: gene_checks
SELECT record_key, gene_id,
       CAST(len(list_distinct(exon_ids)) AS INTEGER) AS n_declared,
       CAST(len(exons) AS INTEGER) AS n_found,
       CAST(len(list_distinct(list_transform(exons, lambda e: e.exon_id))) AS INTEGER) AS n_found_distinct,
       n_absent, ids_match, n_absent = 0 AS contained, ids_match OR n_absent = 0 AS valid
FROM gene_checks
