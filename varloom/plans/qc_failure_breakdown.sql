-- Failed reports per reason, one report per report path.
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
), one AS (
  SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY report_path) = 1
)
SELECT reason, CAST(COUNT(*) AS BIGINT) AS n_samples
FROM (SELECT unnest(fail_reasons) AS reason FROM one WHERE len(fail_reasons) > 0)
GROUP BY reason
