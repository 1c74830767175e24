-- Per-sample heterozygous and homozygous-alternate counts over all calls and their ratio.
SELECT sample_id,
       CAST(COUNT(*) FILTER (WHERE gt IN ('0/1', '1/0', '0|1', '1|0')) AS BIGINT) AS n_het,
       CAST(COUNT(*) FILTER (WHERE gt IN ('1/1', '1|1')) AS BIGINT) AS n_hom,
       CASE WHEN COUNT(*) FILTER (WHERE gt IN ('1/1', '1|1')) = 0 THEN NULL
            ELSE CAST(COUNT(*) FILTER (WHERE gt IN ('0/1', '1/0', '0|1', '1|0')) AS DOUBLE)
                 / COUNT(*) FILTER (WHERE gt IN ('1/1', '1|1')) END AS ratio
FROM calls GROUP BY sample_id
