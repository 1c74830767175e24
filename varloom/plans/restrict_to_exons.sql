-- Calls inside at least one exon of a canonical transcript on the same contig.
WITH r AS (
  SELECT DISTINCT chr, e.start AS s, e."end" AS e
  FROM (SELECT chr, unnest(exons) AS e FROM transcripts WHERE canonical)
)
SELECT c.* FROM calls c WHERE EXISTS (SELECT 1 FROM r WHERE r.chr = c.chr AND c.pos BETWEEN r.s AND r.e)
