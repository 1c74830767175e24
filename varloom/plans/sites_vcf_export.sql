-- Sites-only VCF data lines of the distinct rare variants, numbered in genome order.
WITH kept AS (
  SELECT * FROM calls WHERE filter = 'PASS' AND lad >= 20
), s AS (
  SELECT DISTINCT k.chr, k.pos, k.ref, k.alt
  FROM (SELECT DISTINCT chr, pos, ref, alt FROM kept) k
  LEFT JOIN population p ON k.chr = p.chr AND k.pos = p.pos AND k.ref = p.ref AND k.alt = p.alt
  WHERE p.af_joint IS NULL OR p.af_joint < 0.01
), r AS (
  SELECT *,
         CASE WHEN regexp_full_match(chr, 'chr([1-9]|1[0-9]|2[0-2])') THEN CAST(substr(chr, 4) AS INTEGER)
              WHEN chr = 'chrX' THEN 23 WHEN chr = 'chrY' THEN 24 WHEN chr = 'chrM' THEN 25 ELSE 1000 END AS crank
  FROM s
)
SELECT CAST(row_number() OVER (ORDER BY crank, chr, pos, ref, alt) AS BIGINT) AS line_no,
       concat_ws(chr(9), chr, CAST(pos AS VARCHAR), '.', ref, alt, '.', '.', '.') AS line
FROM r
