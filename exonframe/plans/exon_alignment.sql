-- uses: scan_gene_file, scan_exon_file
WITH RECURSIVE pairs AS (
    SELECT g.record_key, e.record_key AS exon_record_key, g.gene_id, e.exon_id, g.sequence AS gseq, e.sequence AS eseq
    FROM scan_gene_file g JOIN scan_exon_file e ON e.gene_id = g.gene_id
),
occ AS (
    SELECT record_key, exon_record_key, gseq, eseq, strpos(gseq, eseq) AS p FROM pairs WHERE strpos(gseq, eseq) > 0
    UNION ALL
    SELECT record_key, exon_record_key, gseq, eseq, p + strpos(substr(gseq, p + 1), eseq)
    FROM occ WHERE strpos(substr(gseq, p + 1), eseq) > 0
),
starts AS (SELECT record_key, exon_record_key, count(*) AS n FROM occ GROUP BY record_key, exon_record_key)
SELECT p.record_key, p.exon_record_key, p.gene_id, p.exon_id,
       CAST(length(p.eseq) AS INTEGER) AS exon_length,
       CAST(strpos(p.gseq, p.eseq) - 1 AS INTEGER) AS "offset",
       strpos(p.gseq, p.eseq) > 0 AS found,
       CAST(coalesce(s.n, 0) AS INTEGER) AS n_occurrences
FROM pairs p LEFT JOIN starts s USING (record_key, exon_record_key)
