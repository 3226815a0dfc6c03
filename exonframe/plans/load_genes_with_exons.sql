-- uses: scan_gene_file, scan_exon_file
WITH grouped AS (
    SELECT g.record_key,
           list(struct_pack(exon_id := e.exon_id, gene_id := e.gene_id, sequence := e.sequence)
                ORDER BY strpos(g.sequence, e.sequence) - 1, length(e.sequence) DESC, e.exon_id, e.sequence) AS exons
    FROM scan_gene_file g JOIN scan_exon_file e ON e.gene_id = g.gene_id
    GROUP BY g.record_key
)
SELECT g.record_key, g.file_name, g.gene_id, g.exon_ids,
       coalesce(x.exons, []::STRUCT(exon_id VARCHAR, gene_id VARCHAR, sequence VARCHAR)[]) AS exons,
       g.sequence
FROM scan_gene_file g LEFT JOIN grouped x USING (record_key)
