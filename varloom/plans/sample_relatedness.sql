-- Kinship of every pair of samples, by joining their genotypes variant by variant.
WITH g AS (
  SELECT chr, pos, ref, alt, sample_id, MIN(length(replace(replace(replace(gt, '0', ''), '/', ''), '|', ''))) AS copies
  FROM calls
  WHERE filter = 'PASS' AND regexp_full_match(chr, 'chr([1-9]|1[0-9]|2[0-2])') AND regexp_full_match(gt, '[01][/|][01]')
  GROUP BY ALL
  HAVING COUNT(DISTINCT length(replace(replace(replace(gt, '0', ''), '/', ''), '|', ''))) = 1
), pairs AS (
  SELECT a.sample_id AS sample_a, b.sample_id AS sample_b, COUNT(*) AS n_shared,
         COUNT(*) FILTER (WHERE a.copies = b.copies) AS n_same,
         COUNT(*) FILTER (WHERE abs(a.copies - b.copies) = 2) AS n_opposite,
         COUNT(*) FILTER (WHERE a.copies = 1 AND b.copies = 1) AS both_het,
         COUNT(*) FILTER (WHERE a.copies = 1) + COUNT(*) FILTER (WHERE b.copies = 1) AS hets
  FROM g a JOIN g b ON a.chr = b.chr AND a.pos = b.pos AND a.ref = b.ref AND a.alt = b.alt AND a.sample_id < b.sample_id
  GROUP BY ALL
)
SELECT p.sample_a, p.sample_b, n_shared, n_same, n_opposite,
       CASE WHEN hets > 0 THEN (both_het - 2 * n_opposite) / hets END AS kinship,
       upper(trim(sa.patient_id, E' \t\n\r')) = upper(trim(sb.patient_id, E' \t\n\r')) AS same_patient
FROM pairs p
LEFT JOIN samples sa ON sa.sample_id = p.sample_a
LEFT JOIN samples sb ON sb.sample_id = p.sample_b
