-- Annotated rare variants paired with their carrier calls, with patient and call date.
WITH annotated AS (
{annotated_variants}
), carriers AS (
  SELECT chr, pos, ref, alt, sample_id FROM calls
  WHERE filter = 'PASS' AND lad >= 20 AND gt IN ('0/1', '1/0', '0|1', '1|0', '1/1', '1|1')
)
SELECT a.*, c.sample_id, s.patient_id, s.call_date
FROM annotated a
JOIN carriers c ON a.chr = c.chr AND a.pos = c.pos AND a.ref = c.ref AND a.alt = c.alt
LEFT JOIN samples s ON s.sample_id = c.sample_id
