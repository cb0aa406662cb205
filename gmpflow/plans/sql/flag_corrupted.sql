-- Restaged master with Listed rows whose three multiples are all 0 marked Corrupted.
WITH s AS (
  SELECT seq,
         CASE WHEN coalesce(CASE WHEN isnan(CAST(CAST(sub_qib AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_qib END, 0) > 0 THEN 'Mature'
              ELSE coalesce(data_stage, 'Early') END AS stage,
         status = 'Listed'
           AND coalesce(CASE WHEN isnan(CAST(CAST(sub_qib AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_qib END, 0) = 0
           AND coalesce(CASE WHEN isnan(CAST(CAST(sub_nii AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_nii END, 0) = 0
           AND coalesce(CASE WHEN isnan(CAST(CAST(sub_retail AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_retail END, 0) = 0 AS flagged
  FROM ipo_master
)
SELECT seq, CASE WHEN flagged THEN 'Corrupted' ELSE stage END AS data_stage, coalesce(flagged, false) AS flagged FROM s
