-- Class of each distinct variant and, for SNPs, transition or transversion.
WITH s AS (SELECT DISTINCT chr, pos, ref, alt FROM calls), c AS (
  SELECT *,
         CASE WHEN regexp_full_match(upper(ref), '[ACGT]+') AND regexp_full_match(upper(alt), '[ACGT]+') THEN
           CASE WHEN length(ref) = 1 AND length(alt) = 1 AND upper(ref) <> upper(alt) THEN 'SNP'
                WHEN length(ref) = length(alt) AND length(ref) > 1 AND upper(ref) <> upper(alt) THEN 'MNP'
                WHEN length(ref) <> length(alt) THEN 'INDEL'
                ELSE 'OTHER' END
         ELSE 'OTHER' END AS variant_class
  FROM s
)
SELECT chr, pos, ref, alt, variant_class,
       CASE WHEN variant_class = 'SNP' THEN
         CASE WHEN upper(ref) || upper(alt) IN ('AG', 'GA', 'CT', 'TC') THEN 'transition' ELSE 'transversion' END
       END AS substitution
FROM c
