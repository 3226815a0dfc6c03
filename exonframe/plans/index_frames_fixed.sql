-- uses: frames_text
SELECT record_key, pos, gene_id,
       list_transform(string_split(frame_text, ''), lambda t: CAST(CASE t WHEN 'A' THEN 0.0 WHEN 'C' THEN 1.0 WHEN 'G' THEN 2.0
           WHEN 'T' THEN 3.0 WHEN 'N' THEN 4.0 WHEN 'F' THEN 5.0 WHEN 'X' THEN 6.0 ELSE -1.0 END AS DOUBLE)) AS fixed_codes,
       CAST(CASE label WHEN '-' THEN 0.0 WHEN '+' THEN 1.0 END AS DOUBLE) AS label_code
FROM frames_text
