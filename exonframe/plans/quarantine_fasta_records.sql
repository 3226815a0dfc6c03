-- uses: fasta_records
SELECT kind, record_key, file_name, header,
       CASE WHEN sequence = '' THEN 'no_sequence' ELSE 'header_fields' END AS reason,
       CAST(len(string_split(header, '|')) AS INTEGER) AS n_fields
FROM fasta_records
WHERE NOT (sequence <> '' AND len(string_split(header, '|')) = 2)
