-- Carriers of rare variants whose clinical significance has changed since they were annotated.
WITH annotated AS (
{annotated_variants}
), earlier AS (
  SELECT chr, pos, ref, alt, variant_id,
         COALESCE(list_sort(list(DISTINCT gene_symbol) FILTER (WHERE gene_symbol IS NOT NULL)), []) AS gene_symbols,
         COALESCE(list_sort(list(DISTINCT clinvar_significance) FILTER (WHERE clinvar_significance IS NOT NULL)), []) AS earlier,
         bool_or(COALESCE(regexp_matches(lower(clinvar_significance), '(^|&)(likely_)?pathogenic(&|$)'), false)) AS was
  FROM annotated GROUP BY ALL
), changed AS (
  SELECT e.*, s.clin_sig, regexp_matches(lower(s.clin_sig), '(^|&)(likely_)?pathogenic(&|$)') AS now
  FROM earlier e JOIN (SELECT DISTINCT chr, pos, ref, alt, clin_sig FROM scores WHERE clin_sig IS NOT NULL) s USING (chr, pos, ref, alt)
)
SELECT DISTINCT c.sample_id, p.patient_id, v.variant_id, v.gene_symbols, v.earlier, v.clin_sig, CASE WHEN v.now THEN 'up' ELSE 'down' END AS change
FROM changed v
JOIN calls c USING (chr, pos, ref, alt)
LEFT JOIN samples p ON p.sample_id = c.sample_id
WHERE v.now <> v.was AND c.filter = 'PASS' AND c.lad >= 20 AND c.gt IN ('0/1', '1/0', '0|1', '1|0', '1/1', '1|1')
