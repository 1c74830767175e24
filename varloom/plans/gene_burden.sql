-- Rare high-impact variants and their carriers per gene, among samples with a passing QC report.
WITH annotated AS (
{annotated_variants}
), damaging AS (
  SELECT DISTINCT chr, pos, ref, alt, variant_id, gene_symbol FROM annotated
  WHERE consequence_impact = 'high_impact' AND gene_symbol IS NOT NULL
), carried AS (
  SELECT c.sample_id, d.variant_id, d.gene_symbol, bool_or(c.gt IN ('1/1', '1|1')) AS homozygous
  FROM calls c JOIN damaging d ON c.chr = d.chr AND c.pos = d.pos AND c.ref = d.ref AND c.alt = d.alt
  WHERE c.filter = 'PASS' AND c.lad >= 20 AND c.gt IN ('0/1', '1/0', '0|1', '1|0', '1/1', '1|1')
  GROUP BY ALL
), passing AS (
  SELECT DISTINCT sample_id FROM qc_metrics
  WHERE mean_coverage >= 30 AND NOT isnan(mean_coverage)
    AND TRY_CAST(TRIM(REPLACE(mapping_rate, '%', '')) AS DOUBLE) >= 95
    AND tstv_ratio BETWEEN 1.8 AND 2.5
), kept AS (
  SELECT * FROM carried WHERE sample_id IN (SELECT sample_id FROM passing)
), per_sample AS (
  SELECT gene_symbol, sample_id, bool_or(homozygous) OR COUNT(*) >= 2 AS biallelic FROM kept GROUP BY ALL
)
SELECT k.gene_symbol, COUNT(DISTINCT k.variant_id) AS n_variants, COUNT(DISTINCT k.sample_id) AS n_carriers,
       COUNT(DISTINCT k.sample_id) FILTER (WHERE p.biallelic) AS n_biallelic
FROM kept k JOIN per_sample p ON p.gene_symbol = k.gene_symbol AND p.sample_id = k.sample_id
GROUP BY k.gene_symbol
