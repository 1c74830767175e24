-- Hard filter per site: fails when any feature crosses its threshold; NULL or NaN features never fail.
WITH s AS (
  SELECT chr, pos, ref, alts,
         CASE WHEN isnan(qd) THEN NULL ELSE qd END AS qd,
         CASE WHEN isnan(fs) THEN NULL ELSE fs END AS fs,
         CASE WHEN isnan(mq) THEN NULL ELSE mq END AS mq,
         CASE WHEN isnan(mq_rank_sum) THEN NULL ELSE mq_rank_sum END AS mq_rank_sum,
         CASE WHEN isnan(read_pos_rank_sum) THEN NULL ELSE read_pos_rank_sum END AS read_pos_rank_sum
  FROM sites
)
SELECT chr, pos, ref, alts,
       CASE WHEN COALESCE(qd < 2.0, false) OR COALESCE(fs > 60.0, false) OR COALESCE(mq < 40.0, false)
              OR COALESCE(mq_rank_sum < -12.5, false) OR COALESCE(read_pos_rank_sum < -8.0, false)
            THEN 'HARD_FILTER' ELSE 'PASS' END AS filter
FROM s
