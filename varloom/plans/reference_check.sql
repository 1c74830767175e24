-- REF of every gVCF record compared base by base with the genome tiles.
WITH g AS (SELECT DISTINCT chr, tile, start, seq FROM genome), r AS (
  SELECT row_number() OVER () AS rid, sample_id, chr, pos, ref FROM gvcf
), b AS (
  SELECT rid, chr, i, pos + i - 1 AS p, substr(ref, CAST(i AS INTEGER), 1) AS base
  FROM (SELECT rid, chr, pos, ref, unnest(generate_series(1, length(ref))) AS i FROM r)
), m AS (
  SELECT b.rid,
         bool_and(g.seq IS NOT NULL AND b.p < g.start + length(g.seq)) AS covered,
         bool_and(COALESCE(substr(g.seq, CAST(b.p - g.start + 1 AS INTEGER), 1) = b.base, false)) AS matches
  FROM b LEFT JOIN g ON g.chr = b.chr AND g.tile = (b.p - 1) // 1000 AND g.start <= b.p
  GROUP BY b.rid
)
SELECT r.sample_id, r.chr, r.pos, r.ref,
       CASE WHEN r.chr NOT IN (SELECT chr FROM g) THEN 'unknown_contig'
            WHEN NOT m.covered THEN 'not_covered'
            WHEN NOT m.matches THEN 'ref_mismatch'
            ELSE 'ok' END AS status
FROM r JOIN m USING (rid)
