-- One row per gVCF record and real ALT, genotype recoded for that ALT, AD and PL subset.
WITH e AS (
  SELECT sample_id, chr, pos, ref, alts, gt, ad, pl,
         unnest(alts) AS alt, unnest(range(1, len(alts) + 1)) AS k
  FROM gvcf
)
SELECT sample_id, chr, pos, ref, alt, CAST(k AS INTEGER) AS alt_index,
       CASE WHEN gt LIKE '%|%' THEN array_to_string(list_transform(string_split_regex(gt, '[/|]'),
         lambda a: CASE WHEN a = '0' THEN '0' WHEN a = CAST(k AS VARCHAR) THEN '1' ELSE '.' END), '|')
            WHEN gt LIKE '%/%' THEN array_to_string(list_transform(string_split_regex(gt, '[/|]'),
         lambda a: CASE WHEN a = '0' THEN '0' WHEN a = CAST(k AS VARCHAR) THEN '1' ELSE '.' END), '/')
            ELSE array_to_string(list_transform(string_split_regex(gt, '[/|]'),
         lambda a: CASE WHEN a = '0' THEN '0' WHEN a = CAST(k AS VARCHAR) THEN '1' ELSE '.' END), '') END AS gt,
       CASE WHEN len(ad) > k THEN [ad[1], ad[k + 1]] END AS ad,
       CASE WHEN len(pl) = (len(alts) + 1) * (len(alts) + 2) // 2
              THEN [pl[1], pl[k * (k + 1) // 2 + 1], pl[k * (k + 1) // 2 + k + 1]]
            WHEN len(pl) = len(alts) + 1 THEN [pl[1], pl[k + 1]] END AS pl
FROM e
WHERE alt NOT IN ('<NON_REF>', '<*>', '.')
