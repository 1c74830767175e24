-- Genotype and genotype quality from each record's Phred-scaled likelihoods.
WITH r AS (
  SELECT sample_id, chr, pos, pl, len(alts) + 1 AS n,
         list_position(pl, list_min(pl)) - 1 AS idx,
         list_min(pl) AS lo, list_max(pl) AS hi,
         list_sort(pl)[2] - list_sort(pl)[1] AS gap
  FROM gvcf
  WHERE len(pl) > 0 AND len(list_filter(pl, lambda x: x IS NULL)) = 0
), d AS (
  SELECT *, CAST(floor((sqrt(8 * idx + 1) - 1) / 2) AS BIGINT) AS b,
         len(pl) = n * (n + 1) // 2 AS diploid, len(pl) = n AS haploid
  FROM r
)
SELECT sample_id, chr, pos,
       CASE WHEN diploid AND lo = hi THEN './.'
            WHEN diploid THEN CAST(idx - b * (b + 1) // 2 AS BIGINT) || '/' || CAST(b AS VARCHAR)
            WHEN haploid AND lo = hi THEN '.'
            WHEN haploid THEN CAST(idx AS VARCHAR) END AS called_gt,
       CAST(CASE WHEN diploid OR haploid THEN CASE WHEN lo = hi THEN 0 ELSE COALESCE(least(gap, 99), 0) END END AS INTEGER) AS called_gq
FROM d
