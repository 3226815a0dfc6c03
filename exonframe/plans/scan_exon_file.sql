-- uses: fasta_records
SELECT record_key, file_name,
       split_part(header, '|', 2) AS exon_id,
       split_part(header, '|', 1) AS gene_id,
       sequence
FROM fasta_records
WHERE kind = 'exons' AND sequence <> '' AND len(string_split(header, '|')) = 2
