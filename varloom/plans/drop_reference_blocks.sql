-- gVCF records with at least one real ALT allele.
SELECT * FROM gvcf
WHERE len(list_filter(alts, lambda x: x NOT IN ('.', '<NON_REF>', '<*>'))) > 0
