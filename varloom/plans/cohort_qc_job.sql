-- Cohort QC summary over one row per report.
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
SELECT CAST(COUNT(*) AS BIGINT) AS total_samples,
       CAST(COUNT(*) FILTER (WHERE len(fail_reasons) = 0) AS BIGINT) AS passed,
       CAST(COUNT(*) FILTER (WHERE len(fail_reasons) > 0) AS BIGINT) AS failed,
       100.0 * COUNT(*) FILTER (WHERE len(fail_reasons) = 0) / COUNT(*) AS pct_passed,
       100.0 * COUNT(*) FILTER (WHERE len(fail_reasons) > 0) / COUNT(*) AS pct_failed,
       AVG(mean_coverage) AS coverage_mean, STDDEV_SAMP(mean_coverage) AS coverage_sd,
       MIN(mean_coverage) AS coverage_min, MAX(mean_coverage) AS coverage_max,
       AVG(mapping_rate) AS mapping_rate_mean, STDDEV_SAMP(mapping_rate) AS mapping_rate_sd,
       AVG(tstv_ratio) AS tstv_mean, STDDEV_SAMP(tstv_ratio) AS tstv_sd
FROM one
