-- Per-sample read counts by SAM flag bit and the mapping rate over QC-passed reads.
SELECT sample_id,
       CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE flag & 512 <> 0) AS BIGINT) AS qc_failed,
       CAST(COUNT(*) FILTER (WHERE flag & 1024 <> 0) AS BIGINT) AS duplicates,
       CAST(COUNT(*) FILTER (WHERE flag & 256 <> 0) AS BIGINT) AS secondary,
       CAST(COUNT(*) FILTER (WHERE flag & 2048 <> 0) AS BIGINT) AS supplementary,
       CAST(COUNT(*) FILTER (WHERE flag & 512 = 0 AND flag & 4 = 0) AS BIGINT) AS mapped,
       CASE WHEN COUNT(*) FILTER (WHERE flag & 512 = 0) = 0 THEN NULL
            ELSE 100.0 * COUNT(*) FILTER (WHERE flag & 512 = 0 AND flag & 4 = 0) / COUNT(*) FILTER (WHERE flag & 512 = 0) END AS mapping_rate
FROM reads GROUP BY sample_id
