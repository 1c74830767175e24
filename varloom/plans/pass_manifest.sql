-- Manifest of passing reports under the /data/gvcf prefix.
WITH r AS (
  SELECT sample_id, mean_coverage,
         TRY_CAST(TRIM(regexp_replace(TRIM(mapping_rate), '%$', '')) AS DOUBLE) AS mapping_rate,
         tstv_ratio, n_variants, report_path
  FROM qc_metrics
), g AS (
  SELECT *,
         list_concat(
           CASE WHEN COALESCE(mean_coverage >= 30, false) THEN []::VARCHAR[] ELSE ['LOW_COVERAGE'] END,
           CASE WHEN COALESCE(mapping_rate >= 95.0, false) THEN []::VARCHAR[] ELSE ['LOW_MAPPING_RATE'] END,
           CASE WHEN COALESCE(tstv_ratio BETWEEN 1.8 AND 2.5, false) THEN []::VARCHAR[] ELSE ['ABNORMAL_TSTV'] END
         ) AS fail_reasons
  FROM r
)
SELECT sample_id, '/data/gvcf/' || sample_id || '.g.vcf.gz' AS gvcf, '/data/gvcf/' || sample_id || '.g.vcf.gz.tbi' AS gvcf_index
FROM g WHERE len(fail_reasons) = 0
