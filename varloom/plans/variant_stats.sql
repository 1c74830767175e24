-- Per-sample ALT allele counts by class and Ts/Tv from gVCF records.
WITH a AS (
  SELECT sample_id, ref,
         list_filter(alts, lambda x: x NOT IN ('.', '<NON_REF>', '<*>')) AS real_alts
  FROM gvcf
), c AS (
  SELECT sample_id,
         len(real_alts) > 0 AS has_alt,
         len(list_filter(real_alts, lambda x: length(ref) = 1 AND length(x) = 1 AND regexp_full_match(upper(ref), '[ACGT]') AND regexp_full_match(upper(x), '[ACGT]') AND upper(ref) <> upper(x))) AS snps,
         len(list_filter(real_alts, lambda x: length(ref) = length(x) AND length(ref) > 1 AND regexp_full_match(upper(ref), '[ACGT]+') AND regexp_full_match(upper(x), '[ACGT]+') AND upper(ref) <> upper(x))) AS mnps,
         len(list_filter(real_alts, lambda x: length(ref) <> length(x) AND regexp_full_match(upper(ref), '[ACGT]+') AND regexp_full_match(upper(x), '[ACGT]+'))) AS indels,
         len(list_filter(real_alts, lambda x: length(ref) = 1 AND length(x) = 1 AND upper(ref) || upper(x) IN ('AG', 'GA', 'CT', 'TC'))) AS ts,
         len(list_filter(real_alts, lambda x: length(ref) = 1 AND length(x) = 1 AND regexp_full_match(upper(ref), '[ACGT]') AND regexp_full_match(upper(x), '[ACGT]') AND upper(ref) <> upper(x) AND upper(ref) || upper(x) NOT IN ('AG', 'GA', 'CT', 'TC'))) AS tv
  FROM a
)
SELECT sample_id,
       CAST(COUNT(*) FILTER (WHERE has_alt) AS BIGINT) AS n_records,
       CAST(COALESCE(SUM(snps), 0) AS BIGINT) AS n_snps, CAST(COALESCE(SUM(mnps), 0) AS BIGINT) AS n_mnps,
       CAST(COALESCE(SUM(indels), 0) AS BIGINT) AS n_indels,
       CAST(COALESCE(SUM(ts), 0) AS BIGINT) AS n_transitions, CAST(COALESCE(SUM(tv), 0) AS BIGINT) AS n_transversions,
       CASE WHEN COALESCE(SUM(tv), 0) = 0 THEN NULL ELSE CAST(SUM(ts) AS DOUBLE) / SUM(tv) END AS tstv
FROM c GROUP BY sample_id
