-- uses: split_masked
WITH t AS (
    SELECT coalesce(sum(CASE WHEN split = 'train' THEN length(mask) - length(replace(mask, '+', '')) END), 0) AS tp,
           coalesce(sum(CASE WHEN split = 'train' THEN length(replace(mask, '+', '')) END), 0) AS tm,
           coalesce(sum(CASE WHEN split = 'test' THEN length(mask) END), 0) AS te_all,
           coalesce(sum(CASE WHEN split = 'test' THEN length(mask) - length(replace(mask, '+', '')) END), 0) AS te_plus
    FROM split_masked
),
m AS (SELECT *, CASE WHEN tp >= tm THEN '+' ELSE '-' END AS majority_label FROM t),
w AS (SELECT *, CASE WHEN majority_label = '+' THEN te_all - te_plus ELSE te_plus END AS n_wrong,
             CASE WHEN majority_label = '+' THEN 0 ELSE te_plus END AS exon_wrong FROM m)
SELECT majority_label, CAST(te_all AS BIGINT) AS n_frames, CAST(n_wrong AS BIGINT) AS n_wrong,
       CASE WHEN te_all > 0 THEN n_wrong / te_all END AS error,
       CAST(te_plus AS BIGINT) AS n_exon_frames,
       CASE WHEN te_plus > 0 THEN exon_wrong / te_plus END AS exon_error
FROM w
