-- uses: scan_gene_file
WITH c AS (
    SELECT record_key, gene_id, length(sequence) AS n_bases,
           length(sequence) - length(translate(sequence, 'Aa', '')) AS n_a,
           length(sequence) - length(translate(sequence, 'Cc', '')) AS n_c,
           length(sequence) - length(translate(sequence, 'Gg', '')) AS n_g,
           length(sequence) - length(translate(sequence, 'Tt', '')) AS n_t,
           length(sequence) - length(translate(sequence, 'Nn', '')) AS n_n,
           length(sequence) - length(regexp_replace(sequence, '[a-z]', '', 'g')) AS n_lower
    FROM scan_gene_file
)
SELECT record_key, gene_id, CAST(n_bases AS BIGINT) AS n_bases, CAST(n_a AS BIGINT) AS n_a, CAST(n_c AS BIGINT) AS n_c,
       CAST(n_g AS BIGINT) AS n_g, CAST(n_t AS BIGINT) AS n_t, CAST(n_n AS BIGINT) AS n_n,
       CAST(n_bases - n_a - n_c - n_g - n_t - n_n AS BIGINT) AS n_other, CAST(n_lower AS BIGINT) AS n_lower,
       CASE WHEN n_a + n_c + n_g + n_t > 0 THEN (n_c + n_g) / (n_a + n_c + n_g + n_t) END AS gc_share
FROM c
