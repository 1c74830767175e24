-- Recalibration mode, resource flags and highest prior per site.
WITH s AS (
  SELECT chr, pos, ref, alts,
         CASE WHEN length(ref) = 1 AND len(list_filter(alts, lambda a: length(a) <> 1)) = 0 THEN 'SNP' ELSE 'INDEL' END AS mode
  FROM sites
), m AS (
  SELECT k.chr, k.pos, k.ref, k.alts, k.mode,
         bool_or(r.known) AS known, bool_or(r.training) AS training, bool_or(r.truth) AS truth, MAX(r.prior) AS prior
  FROM (SELECT DISTINCT * FROM s) k
  JOIN resources r ON r.mode = k.mode AND r.chr = k.chr AND r.pos = k.pos AND r.ref = k.ref AND list_contains(k.alts, r.alt)
  GROUP BY k.chr, k.pos, k.ref, k.alts, k.mode
)
SELECT s.chr, s.pos, s.ref, s.alts, s.mode,
       COALESCE(m.known, false) AS known, COALESCE(m.training, false) AS training,
       COALESCE(m.truth, false) AS truth, m.prior
FROM s LEFT JOIN m ON m.chr = s.chr AND m.pos = s.pos AND m.ref = s.ref AND m.alts = s.alts AND m.mode = s.mode
