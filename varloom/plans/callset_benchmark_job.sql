-- Precision, recall and F1 per reference-material sample and variant type.
WITH q AS (
  SELECT DISTINCT sample_id, chr, pos, ref, alt,
         array_to_string(list_sort(string_split(replace(gt, '|', '/'), '/')), '/') AS genotype
  FROM calls
  WHERE filter = 'PASS' AND list_contains(string_split_regex(gt, '[/|]'), '1')
    AND sample_id IN (SELECT sample_id FROM curated_calls)
), t AS (
  SELECT DISTINCT sample_id, chr, pos, ref, alt,
         array_to_string(list_sort(string_split(replace(gt, '|', '/'), '/')), '/') AS genotype
  FROM curated_calls
), j AS (
  SELECT COALESCE(q.sample_id, t.sample_id) AS sample_id, COALESCE(q.ref, t.ref) AS ref, COALESCE(q.alt, t.alt) AS alt,
         CASE WHEN q.sample_id IS NOT NULL AND t.sample_id IS NOT NULL THEN 'tp' WHEN q.sample_id IS NOT NULL THEN 'fp' ELSE 'fn' END AS label
  FROM q FULL OUTER JOIN t
    ON q.sample_id = t.sample_id AND q.chr = t.chr AND q.pos = t.pos AND q.ref = t.ref AND q.alt = t.alt AND q.genotype = t.genotype
), m AS (
  SELECT sample_id, CASE WHEN length(ref) = 1 AND length(alt) = 1 THEN 'SNP' ELSE 'INDEL' END AS variant_type,
         CAST(COUNT(*) FILTER (WHERE label = 'tp') AS BIGINT) AS tp,
         CAST(COUNT(*) FILTER (WHERE label = 'fp') AS BIGINT) AS fp,
         CAST(COUNT(*) FILTER (WHERE label = 'fn') AS BIGINT) AS fn
  FROM j GROUP BY 1, 2
), p AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
  FROM m
)
SELECT *, CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM p
