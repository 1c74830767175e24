-- Per-sample QC report: coverage from read depth, mapping rate, Ts/Tv and record count from gVCFs, then the gate.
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
), cov AS (
  SELECT sample_id, CAST(SUM(depth) AS DOUBLE) / COUNT(*) AS mean_coverage FROM d GROUP BY sample_id
), mr AS (
  SELECT sample_id,
         CASE WHEN COUNT(*) FILTER (WHERE flag & 512 = 0) = 0 THEN NULL
              ELSE 100.0 * COUNT(*) FILTER (WHERE flag & 512 = 0 AND flag & 4 = 0) / COUNT(*) FILTER (WHERE flag & 512 = 0) END AS mapping_rate
  FROM reads GROUP BY sample_id
), gv AS (
  SELECT sample_id, ref, list_filter(alts, lambda x: x NOT IN ('.', '<NON_REF>', '<*>')) AS real_alts FROM gvcf
), st AS (
  SELECT sample_id,
         SUM(len(list_filter(real_alts, lambda x: length(ref) = 1 AND length(x) = 1 AND upper(ref) || upper(x) IN ('AG', 'GA', 'CT', 'TC')))) AS ts,
         SUM(len(list_filter(real_alts, lambda x: length(ref) = 1 AND length(x) = 1 AND regexp_full_match(upper(ref), '[ACGT]') AND regexp_full_match(upper(x), '[ACGT]') AND upper(ref) <> upper(x) AND upper(ref) || upper(x) NOT IN ('AG', 'GA', 'CT', 'TC')))) AS tv,
         COUNT(*) AS n_variants
  FROM gv GROUP BY sample_id
), ids AS (
  SELECT sample_id FROM cov UNION SELECT sample_id FROM mr UNION SELECT sample_id FROM st
), j AS (
  SELECT ids.sample_id, cov.mean_coverage, mr.mapping_rate,
         CASE WHEN st.tv = 0 THEN NULL ELSE CAST(st.ts AS DOUBLE) / st.tv END AS tstv_ratio,
         CAST(st.n_variants AS BIGINT) AS n_variants
  FROM ids LEFT JOIN cov USING (sample_id) LEFT JOIN mr USING (sample_id) LEFT JOIN st USING (sample_id)
), g AS (
  SELECT *,
         list_concat(
           CASE WHEN COALESCE(mean_coverage >= 30, false) THEN []::VARCHAR[] ELSE ['LOW_COVERAGE'] END,
           CASE WHEN COALESCE(mapping_rate >= 95.0, false) THEN []::VARCHAR[] ELSE ['LOW_MAPPING_RATE'] END,
           CASE WHEN COALESCE(tstv_ratio BETWEEN 1.8 AND 2.5, false) THEN []::VARCHAR[] ELSE ['ABNORMAL_TSTV'] END
         ) AS fail_reasons
  FROM j
)
SELECT sample_id, mean_coverage, mapping_rate, tstv_ratio, n_variants, len(fail_reasons) = 0 AS qc_status, fail_reasons FROM g
