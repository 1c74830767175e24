-- Rare or novel variants: the summary left-joined to population frequencies, af_joint below 0.01 or NULL.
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
), variant_summary AS (
SELECT chr || '-' || CAST(pos AS VARCHAR) || '-' || ref || '-' || alt AS variant_id,
       chr, pos, ref, alt,
       CAST(total_samples AS BIGINT) AS total_samples,
       CAST(no_of_homs AS BIGINT) AS no_of_homs,
       CAST(no_of_hets AS BIGINT) AS no_of_hets,
       avg_lad, avg_dp, avg_gq,
       CAST(2 * no_of_homs + no_of_hets AS BIGINT) AS allele_count,
       CAST(2 * no_of_homs + no_of_hets AS DOUBLE) / (2 * total_samples) AS cohort_af
FROM counts
)
SELECT s.*,
       COALESCE(p.af_joint, 0.0) AS gnomad_af_joint,
       p.af_afr AS gnomad_af_afr, p.af_amr AS gnomad_af_amr, p.af_eas AS gnomad_af_eas,
       p.af_nfe AS gnomad_af_nfe, p.af_sas AS gnomad_af_sas,
       p.ac AS gnomad_ac, p.an AS gnomad_an, p.nhomalt AS gnomad_nhomalt,
       p.chr IS NULL AS is_novel
FROM variant_summary s
LEFT JOIN population p ON s.chr = p.chr AND s.pos = p.pos AND s.ref = p.ref AND s.alt = p.alt
WHERE p.af_joint IS NULL OR p.af_joint < 0.01
