-- uses: load_valid_genes
WITH RECURSIVE steps AS (
    SELECT record_key, gene_id, exons, sequence, 0 AS i, sequence AS m, CAST(NULL AS INTEGER) AS n_matches, CAST(NULL AS BIGINT) AS n_marked
    FROM load_valid_genes
    UNION ALL
    SELECT record_key, gene_id, exons, sequence, i + 1,
           replace(m, exons[i + 1].sequence, repeat('+', length(exons[i + 1].sequence))),
           CAST((length(m) - length(replace(m, exons[i + 1].sequence, ''))) // length(exons[i + 1].sequence) AS INTEGER),
           CAST((length(m) - length(replace(m, exons[i + 1].sequence, ''))) // length(exons[i + 1].sequence) * length(exons[i + 1].sequence)
                - (length(m) - length(replace(m, exons[i + 1].sequence, '')))
                + (length(replace(m, exons[i + 1].sequence, repeat('+', length(exons[i + 1].sequence))))
                   - length(replace(replace(m, exons[i + 1].sequence, repeat('+', length(exons[i + 1].sequence))), '+', '')))
                - (length(m) - length(replace(m, '+', ''))) AS BIGINT)
    FROM steps WHERE i < len(exons)
)
SELECT record_key, CAST(i - 1 AS INTEGER) AS exon_index, gene_id,
       exons[i].exon_id AS exon_id,
       CAST(length(exons[i].sequence) AS INTEGER) AS exon_length,
       CAST(strpos(sequence, exons[i].sequence) - 1 AS INTEGER) AS "offset",
       n_matches, n_marked
FROM steps WHERE i >= 1
