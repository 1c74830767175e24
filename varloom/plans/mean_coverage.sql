-- Per-sample mean read depth over covered positions, walking each counted read's CIGAR base by base.
WITH r AS (
  SELECT row_number() OVER () AS rid, sample_id, chr, pos, cigar FROM reads
  WHERE flag & 4 = 0 AND flag & 256 = 0 AND flag & 512 = 0 AND flag & 1024 = 0 AND chr <> '*'
), ops AS (
  SELECT rid, sample_id, chr, pos,
         unnest(regexp_extract_all(cigar, '(\d+)[MIDNSHP=X]', 1)) AS n,
         unnest(regexp_extract_all(cigar, '\d+([MIDNSHP=X])', 1)) AS op,
         unnest(range(1, len(regexp_extract_all(cigar, '\d+[MIDNSHP=X]')) + 1)) AS k
  FROM r
), o AS (
  SELECT *, CAST(n AS BIGINT) AS len,
         COALESCE(SUM(CASE WHEN op IN ('M', '=', 'X', 'D', 'N') THEN CAST(n AS BIGINT) ELSE 0 END)
           OVER (PARTITION BY rid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM ops
), b AS (
  SELECT sample_id, chr, CAST(pos + off AS BIGINT) AS s, CAST(pos + off + len - 1 AS BIGINT) AS e FROM o WHERE op IN ('M', '=', 'X') AND len > 0
), p AS (
  SELECT sample_id, chr, unnest(generate_series(s, e)) AS p FROM b
), d AS (
  SELECT sample_id, chr, p, COUNT(*) AS depth FROM p GROUP BY sample_id, chr, p
)
SELECT sample_id, CAST(COUNT(*) AS BIGINT) AS covered_bases, CAST(SUM(depth) AS DOUBLE) / COUNT(*) AS mean_coverage
FROM d GROUP BY sample_id
