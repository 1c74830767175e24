-- The population group whose allele frequencies fit each sample's genotypes best.
WITH g AS (
  SELECT chr, pos, ref, alt, sample_id, MIN(length(replace(replace(replace(gt, '0', ''), '/', ''), '|', ''))) AS copies
  FROM calls
  WHERE filter = 'PASS' AND regexp_full_match(chr, 'chr([1-9]|1[0-9]|2[0-2])') AND regexp_full_match(gt, '[01][/|][01]')
  GROUP BY ALL
  HAVING COUNT(DISTINCT length(replace(replace(replace(gt, '0', ''), '/', ''), '|', ''))) = 1
), p AS (
  SELECT chr, pos, ref, alt, MIN(af_afr) AS afr, MIN(af_amr) AS amr, MIN(af_eas) AS eas, MIN(af_nfe) AS nfe, MIN(af_sas) AS sas
  FROM population GROUP BY ALL
  HAVING bool_and(COALESCE(NOT isnan(af_afr + af_amr + af_eas + af_nfe + af_sas), false))
     AND COUNT(DISTINCT (af_afr, af_amr, af_eas, af_nfe, af_sas)) = 1
), chances AS (
  SELECT g.sample_id, g.copies, grp, least(greatest(af, 0.001), 0.999) AS q
  FROM g JOIN p USING (chr, pos, ref, alt), LATERAL (VALUES ('afr', afr), ('amr', amr), ('eas', eas), ('nfe', nfe), ('sas', sas)) v(grp, af)
), sums AS (
  SELECT sample_id, grp, COUNT(*) AS n, COUNT(*) FILTER (WHERE copies = 1) AS hets, COUNT(*) FILTER (WHERE copies = 2) AS homs,
         SUM(ln(CASE copies WHEN 0 THEN (1 - q) * (1 - q) WHEN 1 THEN 2 * q * (1 - q) ELSE q * q END)) AS ll
  FROM chances GROUP BY ALL
), samples_by_group AS (
  SELECT sample_id, any_value(n) AS n_variants,
         MAX(ll) FILTER (WHERE grp = 'afr') AS loglik_afr, MAX(ll) FILTER (WHERE grp = 'amr') AS loglik_amr,
         MAX(ll) FILTER (WHERE grp = 'eas') AS loglik_eas, MAX(ll) FILTER (WHERE grp = 'nfe') AS loglik_nfe,
         MAX(ll) FILTER (WHERE grp = 'sas') AS loglik_sas,
         arg_max(grp, ll ORDER BY grp) AS ancestry,
         CASE WHEN any_value(homs) > 0 THEN any_value(hets) / any_value(homs) END AS het_hom_ratio
  FROM sums GROUP BY sample_id
)
SELECT *, median(het_hom_ratio) OVER (PARTITION BY ancestry) AS group_median FROM samples_by_group
