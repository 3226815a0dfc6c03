-- uses: fasta_records
SELECT record_key, file_name,
       split_part(header, '|', 1) AS gene_id,
       list_filter(string_split(split_part(header, '|', 2), ';'), lambda x: trim(x, {CTL}) <> '') AS exon_ids,
       sequence
FROM fasta_records
WHERE kind = 'genes' AND sequence <> '' AND len(string_split(header, '|')) = 2
