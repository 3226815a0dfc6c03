-- uses: exonic_base_counts
WITH b AS (
    SELECT CAST(10 ** (length(CAST(n_bases AS VARCHAR)) - 1) AS BIGINT) AS band, n_bases, n_exon_bases
    FROM exonic_base_counts WHERE n_bases > 0
)
SELECT band, CAST(count(*) AS BIGINT) AS n_genes, CAST(sum(n_bases) AS BIGINT) AS n_bases,
       CAST(sum(n_exon_bases) AS BIGINT) AS n_exon_bases,
       sum(n_exon_bases) / sum(n_bases) AS exon_share,
       sum(n_bases) / sum(sum(n_bases)) OVER () AS frame_share
FROM b GROUP BY band
