-- uses: fasta_records
SELECT kind, record_key, file_name, header, sequence FROM fasta_records
