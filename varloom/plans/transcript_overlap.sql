-- Distinct variants paired with transcripts within 5,000 bases, with location and exon or intron number.
WITH v AS (
  SELECT DISTINCT chr, pos, ref, alt FROM calls
), p AS (
  SELECT v.*, v.pos + length(v.ref) - 1 AS vend, t.transcript_id, t.gene_id, t.symbol, t.biotype,
         t.start AS ts, t."end" AS te, t.strand, t.exons, len(t.exons) AS n
  FROM v JOIN transcripts t
    ON v.chr = t.chr AND v.pos <= t."end" + 5000 AND v.pos + length(v.ref) - 1 >= t.start - 5000
), h AS (
  SELECT p.*,
         list_filter(range(1, n + 1), lambda j: exons[j].start <= vend AND exons[j]."end" >= pos) AS hits,
         list_filter(range(1, n), lambda j: exons[j]."end" < pos AND exons[j + 1].start > vend) AS gaps
  FROM p
)
SELECT chr, pos, ref, alt, transcript_id, gene_id, symbol, biotype,
       CASE WHEN len(hits) > 0 THEN 'exonic'
            WHEN pos <= te AND vend >= ts THEN 'intronic'
            WHEN (vend < ts) <> (strand = '-') THEN 'upstream'
            ELSE 'downstream' END AS location,
       CASE WHEN len(hits) > 0 THEN
         CAST(CASE WHEN strand = '-' THEN n - list_max(hits) + 1 ELSE list_min(hits) END AS VARCHAR) || '/' || CAST(n AS VARCHAR)
       END AS exon,
       CASE WHEN len(hits) = 0 AND pos <= te AND vend >= ts AND len(gaps) > 0 THEN
         CAST(CASE WHEN strand = '-' THEN n - list_min(gaps) ELSE list_min(gaps) END AS VARCHAR) || '/' || CAST(n - 1 AS VARCHAR)
       END AS intron
FROM h
