-- Rare variants with per-transcript annotations and an impact class per consequence.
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
), rare_variants AS (
SELECT s.*,
       COALESCE(p.af_joint, 0.0) AS gnomad_af_joint,
       p.af_afr AS gnomad_af_afr, p.af_amr AS gnomad_af_amr, p.af_eas AS gnomad_af_eas,
       p.af_nfe AS gnomad_af_nfe, p.af_sas AS gnomad_af_sas,
       p.ac AS gnomad_ac, p.an AS gnomad_an, p.nhomalt AS gnomad_nhomalt,
       p.chr IS NULL AS is_novel
FROM variant_summary s
LEFT JOIN population p ON s.chr = p.chr AND s.pos = p.pos AND s.ref = p.ref AND s.alt = p.alt
WHERE p.af_joint IS NULL OR p.af_joint < 0.01
)
SELECT r.variant_id, r.chr, r.pos, r.ref, r.alt, r.total_samples, r.no_of_homs, r.no_of_hets,
       r.avg_lad, r.avg_dp, r.avg_gq, r.allele_count, r.cohort_af,
       r.gnomad_af_joint, r.gnomad_af_afr, r.gnomad_af_amr, r.gnomad_af_eas, r.gnomad_af_nfe, r.gnomad_af_sas,
       r.is_novel,
       NULLIF(NULLIF(a.consequence, '.'), '') AS consequence,
       NULLIF(NULLIF(a.symbol, '.'), '') AS gene_symbol,
       NULLIF(NULLIF(a.gene, '.'), '') AS gene_id,
       NULLIF(NULLIF(a.feature, '.'), '') AS transcript_id,
       NULLIF(NULLIF(a.biotype, '.'), '') AS biotype,
       NULLIF(NULLIF(a.hgvsc, '.'), '') AS hgvsc,
       NULLIF(NULLIF(a.hgvsp, '.'), '') AS hgvsp,
       NULLIF(NULLIF(a.protein_position, '.'), '') AS protein_position,
       NULLIF(NULLIF(a.amino_acids, '.'), '') AS amino_acids,
       a.cadd_phred, a.revel,
       NULLIF(NULLIF(a.polyphen, '.'), '') AS polyphen,
       NULLIF(NULLIF(a.sift, '.'), '') AS sift,
       NULLIF(NULLIF(a.clin_sig, '.'), '') AS clinvar_significance,
       CASE
         WHEN a.consequence LIKE '%stop_gained%' OR a.consequence LIKE '%frameshift%'
           OR a.consequence LIKE '%splice_acceptor%' OR a.consequence LIKE '%splice_donor%' THEN 'high_impact'
         WHEN a.consequence LIKE '%missense%' OR a.consequence LIKE '%inframe%' THEN 'moderate_impact'
         WHEN a.consequence LIKE '%synonymous%' OR a.consequence LIKE '%intron%' THEN 'low_impact'
         ELSE 'modifier'
       END AS consequence_impact
FROM rare_variants r
LEFT JOIN annotations a ON r.chr = a.chrom AND r.pos = a.pos AND r.ref = a.ref AND r.alt = a.alt
