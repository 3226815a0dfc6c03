-- uses: frames_text
SELECT record_key, gene_id, pos, string_split(frame_text, '') AS features, label FROM frames_text
