-- Site IDs filled from known catalogue entries whose allele is among the site's ALTs.
WITH cat AS (
  SELECT chr, pos, ref, alt, MIN(id) AS id FROM resources WHERE known AND id IS NOT NULL GROUP BY chr, pos, ref, alt
), m AS (
  SELECT s.chr, s.pos, s.ref, s.alts, MIN(c.id) AS known_id
  FROM (SELECT DISTINCT chr, pos, ref, alts FROM sites) s
  JOIN cat c ON c.chr = s.chr AND c.pos = s.pos AND c.ref = s.ref AND list_contains(s.alts, c.alt)
  GROUP BY s.chr, s.pos, s.ref, s.alts
)
SELECT s.chr, s.pos, s.ref, s.alts,
       CASE WHEN s.id <> '.' THEN s.id ELSE COALESCE(m.known_id, '.') END AS id
FROM sites s LEFT JOIN m ON m.chr = s.chr AND m.pos = s.pos AND m.ref = s.ref AND m.alts = s.alts
