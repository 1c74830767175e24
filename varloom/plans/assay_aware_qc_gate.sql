-- QC gate with exome limits for WES samples and whole-genome limits for the rest.
WITH r AS (
  SELECT q.sample_id, q.mean_coverage,
         TRY_CAST(TRIM(regexp_replace(TRIM(q.mapping_rate), '%$', '')) AS DOUBLE) AS mapping_rate,
         q.tstv_ratio, q.report_path,
         COALESCE(s.assay = 'WES', false) AS wes
  FROM qc_metrics q LEFT JOIN samples s ON q.sample_id = s.sample_id
), g AS (
  SELECT *,
         list_concat(
           CASE WHEN COALESCE(mean_coverage >= CASE WHEN wes THEN 100.0 ELSE 30.0 END, false) THEN []::VARCHAR[] ELSE ['LOW_COVERAGE'] END,
           CASE WHEN COALESCE(mapping_rate >= 95.0, false) THEN []::VARCHAR[] ELSE ['LOW_MAPPING_RATE'] END,
           CASE WHEN COALESCE(tstv_ratio BETWEEN CASE WHEN wes THEN 3.0 ELSE 1.8 END AND CASE WHEN wes THEN 3.5 ELSE 2.5 END, false)
                THEN []::VARCHAR[] ELSE ['ABNORMAL_TSTV'] END
         ) AS fail_reasons
  FROM r
)
SELECT sample_id, report_path, len(fail_reasons) = 0 AS qc_status, fail_reasons FROM g
