-- The variant summary per registered sex; males have one copy of chrX.
WITH kept AS (
  SELECT c.*, s.sex, COALESCE(s.sex = 'M' AND c.chr = 'chrX', false) AS one_copy
  FROM calls c LEFT JOIN samples s ON s.sample_id = c.sample_id
  WHERE c.filter = 'PASS' AND c.lad >= 20
), counts AS (
  SELECT chr, pos, ref, alt, sex, one_copy, COUNT(DISTINCT sample_id) AS total_samples,
         COUNT(*) FILTER (WHERE NOT one_copy AND gt IN ('1/1', '1|1')) AS no_of_homs,
         COUNT(*) FILTER (WHERE NOT one_copy AND gt IN ('0/1', '1/0', '0|1', '1|0')) AS no_of_hets,
         COUNT(*) FILTER (WHERE one_copy AND gt IN ('1/1', '1|1', '0/1', '1/0', '0|1', '1|0', '1')) AS no_of_hemis,
         AVG(lad) AS avg_lad, AVG(dp) AS avg_dp, AVG(gq) AS avg_gq
  FROM kept GROUP BY ALL
)
SELECT chr || '-' || pos || '-' || ref || '-' || alt AS variant_id, chr, pos, ref, alt, sex,
       total_samples, no_of_homs, no_of_hets, no_of_hemis, avg_lad, avg_dp, avg_gq,
       2 * no_of_homs + no_of_hets + no_of_hemis AS allele_count,
       CASE WHEN one_copy THEN 1 ELSE 2 END * total_samples AS allele_number,
       (2 * no_of_homs + no_of_hets + no_of_hemis) / (CASE WHEN one_copy THEN 1 ELSE 2 END * total_samples) AS cohort_af
FROM counts
