-- Genome tiles with 100 bases from each adjacent tile.
WITH g AS (SELECT DISTINCT chr, tile, start, seq FROM genome)
SELECT g.chr, g.tile, g.start,
       g.start - length(COALESCE(right(l.seq, 100), '')) AS flanked_start,
       COALESCE(right(l.seq, 100), '') || g.seq || COALESCE(left(r.seq, 100), '') AS flanked_seq
FROM g
LEFT JOIN g l ON l.chr = g.chr AND l.start = g.start - 1000
LEFT JOIN g r ON r.chr = g.chr AND r.start = g.start + 1000
