-- uses: valid_masked
SELECT *,
       CASE WHEN CAST('0x' || substr(md5('split:42:' || gene_id), 1, 8) AS BIGINT) < 858993459 THEN 'test' ELSE 'train' END AS split
FROM valid_masked
