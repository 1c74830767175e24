-- Carried rare high-impact variants that fit the inheritance of a disease gene.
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
), counted AS (
  SELECT *, COUNT(*) OVER (PARTITION BY sample_id, gene_symbol) AS variants_in_gene FROM carried
)
SELECT c.sample_id, s.patient_id, c.variant_id, c.gene_symbol, g.phenotype, g.inheritance, c.homozygous, c.variants_in_gene
FROM counted c
JOIN (SELECT DISTINCT * FROM clinical_genes) g ON g.gene_symbol = c.gene_symbol
LEFT JOIN samples s ON s.sample_id = c.sample_id
WHERE CASE g.inheritance
        WHEN 'AR' THEN c.homozygous OR c.variants_in_gene >= 2
        WHEN 'XL' THEN c.homozygous OR COALESCE(s.sex = 'M', false)
        ELSE true END
