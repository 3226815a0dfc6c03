-- uses: valid_masked
WITH RECURSIVE ex AS (
    SELECT DISTINCT record_key, sequence AS gseq, unnest(list_transform(exons, lambda e: e.sequence)) AS eseq FROM valid_masked
),
occ AS (
    SELECT record_key, gseq, eseq, length(eseq) AS m, strpos(gseq, eseq) AS s FROM ex WHERE strpos(gseq, eseq) > 0
    UNION ALL
    SELECT record_key, gseq, eseq, m, s + strpos(substr(gseq, s + 1), eseq)
    FROM occ WHERE strpos(substr(gseq, s + 1), eseq) > 0
),
cov AS (
    SELECT DISTINCT record_key, s + j AS p FROM (SELECT *, unnest(generate_series(0, m - 1)) AS j FROM occ)
),
per AS (
    SELECT c.record_key, count(*) AS n_union, count(*) FILTER (WHERE substr(v.mask, CAST(c.p AS INTEGER), 1) = '-') AS n_union_only
    FROM cov c JOIN valid_masked v USING (record_key) GROUP BY c.record_key
)
SELECT v.record_key, v.gene_id,
       CAST(length(v.sequence) AS BIGINT) AS n_bases,
       CAST(length(v.mask) - length(replace(v.mask, '+', '')) AS BIGINT) AS n_mask,
       CAST(coalesce(p.n_union, 0) AS BIGINT) AS n_union,
       CAST(coalesce(p.n_union_only, 0) AS BIGINT) AS n_union_only,
       CAST(length(v.mask) - length(replace(v.mask, '+', '')) - (coalesce(p.n_union, 0) - coalesce(p.n_union_only, 0)) AS BIGINT) AS n_mask_only
FROM valid_masked v LEFT JOIN per p USING (record_key)
