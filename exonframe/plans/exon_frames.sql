-- uses: frames_text
SELECT record_key, pos, gene_id FROM frames_text WHERE split = 'test' AND label = '+'
