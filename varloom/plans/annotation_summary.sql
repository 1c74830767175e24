-- Annotation rows and distinct variants by consequence term, by contig and by biotype.
WITH t AS (
  SELECT 'consequence' AS dimension, term AS value, chrom, pos, ref, alt
  FROM (SELECT chrom, pos, ref, alt, unnest(list_distinct(string_split(consequence, '&'))) AS term FROM annotations)
  UNION ALL SELECT 'chrom', chrom, chrom, pos, ref, alt FROM annotations
  UNION ALL SELECT 'biotype', biotype, chrom, pos, ref, alt FROM annotations
)
SELECT dimension, value, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT (chrom, pos, ref, alt)) AS BIGINT) AS n_variants
FROM t GROUP BY dimension, value
