-- Most severe annotation per variant, ties to the smallest transcript id with NULL last.
WITH a AS (
  SELECT chrom || '-' || CAST(pos AS VARCHAR) || '-' || ref || '-' || alt AS variant_id, feature, consequence,
         CASE
           WHEN consequence LIKE '%stop_gained%' OR consequence LIKE '%frameshift%'
             OR consequence LIKE '%splice_acceptor%' OR consequence LIKE '%splice_donor%' THEN 'high_impact'
           WHEN consequence LIKE '%missense%' OR consequence LIKE '%inframe%' THEN 'moderate_impact'
           WHEN consequence LIKE '%synonymous%' OR consequence LIKE '%intron%' THEN 'low_impact'
           ELSE 'modifier' END AS consequence_impact
  FROM annotations
), r AS (
  SELECT *, row_number() OVER (
    PARTITION BY variant_id
    ORDER BY CASE consequence_impact WHEN 'high_impact' THEN 4 WHEN 'moderate_impact' THEN 3 WHEN 'low_impact' THEN 2 ELSE 1 END DESC,
             feature ASC NULLS LAST, consequence) AS rn
  FROM a
)
SELECT variant_id, feature AS transcript_id, consequence, consequence_impact FROM r WHERE rn = 1
