-- Non-reference records before and after splitting multi-allelic records.
WITH a AS (
  SELECT len(list_filter(alts, lambda x: x NOT IN ('.', '<NON_REF>', '<*>'))) AS n FROM gvcf
)
SELECT CAST(COUNT(*) FILTER (WHERE n > 0) AS BIGINT) AS records_before,
       CAST(COALESCE(SUM(n), 0) AS BIGINT) AS records_after,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS multiallelic_records
FROM a
