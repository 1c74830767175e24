-- Per-variant summary of passing calls: carrier counts, mean depths, cohort allele frequency.
WITH kept AS (
  SELECT * FROM calls WHERE filter = 'PASS' AND lad >= 20
), counts AS (
  SELECT chr, pos, ref, alt,
         COUNT(DISTINCT sample_id) AS total_samples,
         COUNT(*) FILTER (WHERE gt IN ('1/1', '1|1')) AS no_of_homs,
         COUNT(*) FILTER (WHERE gt IN ('0/1', '1/0', '0|1', '1|0')) AS no_of_hets,
         AVG(lad) AS avg_lad, AVG(dp) AS avg_dp, AVG(gq) AS avg_gq
  FROM kept
  GROUP BY chr, pos, ref, alt
)
SELECT chr || '-' || CAST(pos AS VARCHAR) || '-' || ref || '-' || alt AS variant_id,
       chr, pos, ref, alt,
       CAST(total_samples AS BIGINT) AS total_samples,
       CAST(no_of_homs AS BIGINT) AS no_of_homs,
       CAST(no_of_hets AS BIGINT) AS no_of_hets,
       avg_lad, avg_dp, avg_gq,
       CAST(2 * no_of_homs + no_of_hets AS BIGINT) AS allele_count,
       CAST(2 * no_of_homs + no_of_hets AS DOUBLE) / (2 * total_samples) AS cohort_af
FROM counts
