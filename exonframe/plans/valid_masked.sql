-- uses: load_valid_genes
SELECT *,
       regexp_replace(
           list_reduce(list_prepend(sequence, list_transform(exons, lambda e: e.sequence)),
                       lambda m, s: replace(m, s, repeat('+', length(s)))),
           '[^+]', '-', 'g') AS mask
FROM load_valid_genes
