-- Distinct samples in the gVCFs and whether at least one is present.
SELECT CAST(COUNT(DISTINCT sample_id) AS BIGINT) AS n_samples, COUNT(DISTINCT sample_id) >= 1 AS ok FROM gvcf
