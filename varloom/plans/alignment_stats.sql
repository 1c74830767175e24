-- Per-sample summary of primary mapped QC-passed reads.
SELECT sample_id,
       CAST(COUNT(*) AS BIGINT) AS n_reads,
       CAST(SUM(read_length) AS BIGINT) AS total_bases,
       AVG(read_length) AS mean_read_length,
       AVG(mapq) AS mean_mapq,
       AVG(tlen) FILTER (WHERE tlen > 0) AS mean_insert_size
FROM reads
WHERE flag & 4 = 0 AND flag & 256 = 0 AND flag & 512 = 0 AND flag & 2048 = 0
GROUP BY sample_id
