-- Unique variant sites of the call table.
SELECT DISTINCT chr, pos, ref, alt FROM calls
