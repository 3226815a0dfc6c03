-- Pairs of genes, and pairs of exons, that share bases of a chromosome.
WITH intervals AS (
  SELECT DISTINCT 'gene' AS kind, chromosome, gene_id, '' AS exon_id, gene_start AS s, gene_end AS e, strand FROM exon_positions
  UNION ALL
  SELECT DISTINCT 'exon', chromosome, gene_id, exon_id, exon_start, exon_end, strand FROM exon_positions
)
SELECT a.kind, a.chromosome,
  a.gene_id AS a_gene_id, a.exon_id AS a_exon_id, a.s AS a_start, a.e AS a_end, a.strand AS a_strand,
  b.gene_id AS b_gene_id, b.exon_id AS b_exon_id, b.s AS b_start, b.e AS b_end, b.strand AS b_strand,
  least(a.e, b.e) - greatest(a.s, b.s) + 1 AS n_shared
FROM intervals a JOIN intervals b ON a.kind = b.kind AND a.chromosome = b.chromosome AND a.s <= b.e AND b.s <= a.e
WHERE a.s <= a.e AND b.s <= b.e
  AND (a.gene_id, a.exon_id, a.s, a.e, a.strand) < (b.gene_id, b.exon_id, b.s, b.e, b.strand)
