-- Distinct variants ranked in genome order: chr1..chr22, chrX, chrY, chrM, then other contigs by name.
WITH s AS (SELECT DISTINCT chr, pos, ref, alt FROM calls), r AS (
  SELECT *,
         CASE WHEN regexp_full_match(chr, 'chr([1-9]|1[0-9]|2[0-2])') THEN CAST(substr(chr, 4) AS INTEGER)
              WHEN chr = 'chrX' THEN 23 WHEN chr = 'chrY' THEN 24 WHEN chr = 'chrM' THEN 25 ELSE 1000 END AS crank
  FROM s
)
SELECT chr || '-' || CAST(pos AS VARCHAR) || '-' || ref || '-' || alt AS variant_id, chr, pos, ref, alt,
       CAST(row_number() OVER (ORDER BY crank, chr, pos, ref, alt) AS BIGINT) AS locus_rank
FROM r
