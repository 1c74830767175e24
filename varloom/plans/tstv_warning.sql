-- Per-sample Ts/Tv with a warning below 1 or at 6 and above.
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
), s AS (
  SELECT sample_id, CAST(COALESCE(SUM(ts), 0) AS BIGINT) AS ts, CAST(COALESCE(SUM(tv), 0) AS BIGINT) AS tv FROM c GROUP BY sample_id
)
SELECT sample_id, ts, tv, CASE WHEN tv = 0 THEN NULL ELSE CAST(ts AS DOUBLE) / tv END AS ratio,
       CASE WHEN tv = 0 THEN NULL ELSE (CAST(ts AS DOUBLE) / tv < 1 OR CAST(ts AS DOUBLE) / tv >= 6) END AS warning
FROM s
