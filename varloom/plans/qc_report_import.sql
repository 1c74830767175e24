-- QC reports with the mapping rate parsed from percent text.
SELECT sample_id, mean_coverage,
       TRY_CAST(TRIM(regexp_replace(TRIM(mapping_rate), '%$', '')) AS DOUBLE) AS mapping_rate,
       tstv_ratio, n_variants, report_path
FROM qc_metrics
