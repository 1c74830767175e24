-- Per reference-material sample: shared variant keys and the share with an agreeing unphased genotype.
WITH c AS (
  SELECT DISTINCT sample_id, chr, pos, ref, alt,
         array_to_string(list_sort(string_split(replace(gt, '|', '/'), '/')), '/') AS genotype
  FROM calls WHERE sample_id IN (SELECT sample_id FROM curated_calls)
), t AS (
  SELECT DISTINCT sample_id, chr, pos, ref, alt,
         array_to_string(list_sort(string_split(replace(gt, '|', '/'), '/')), '/') AS genotype
  FROM curated_calls
), k AS (
  SELECT c.sample_id, c.chr, c.pos, c.ref, c.alt, bool_or(c.genotype = t.genotype) AS agree
  FROM c JOIN t ON c.sample_id = t.sample_id AND c.chr = t.chr AND c.pos = t.pos AND c.ref = t.ref AND c.alt = t.alt
  GROUP BY 1, 2, 3, 4, 5
)
SELECT sample_id, CAST(COUNT(*) AS BIGINT) AS n_shared, CAST(COUNT(*) FILTER (WHERE agree) AS BIGINT) AS n_concordant,
       CAST(COUNT(*) FILTER (WHERE agree) AS DOUBLE) / COUNT(*) AS concordance
FROM k GROUP BY sample_id
