-- Reasons for each row labelled Corrupted; null and NaN read as 0.
WITH m AS (
  SELECT seq, name,
         coalesce(CASE WHEN isnan(CAST(CAST(sub_qib AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_qib END, 0) AS q,
         coalesce(CASE WHEN isnan(CAST(CAST(sub_nii AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_nii END, 0) AS n,
         coalesce(CASE WHEN isnan(CAST(CAST(sub_retail AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_retail END, 0) AS r,
         coalesce(CASE WHEN isnan(CAST(CAST(ipo_size_cr AS VARCHAR) AS DOUBLE)) THEN 0 ELSE ipo_size_cr END, 0) AS s
  FROM ipo_master WHERE data_stage = 'Corrupted'
), j AS (
  SELECT seq, name,
         concat_ws(', ',
           CASE WHEN q = 0 AND n = 0 AND r = 0 THEN 'all subscriptions 0' WHEN q = 0 THEN 'QIB 0' END,
           CASE WHEN s = 0 THEN 'size 0' END) AS reasons
  FROM m
)
SELECT seq, name, CASE WHEN reasons = '' THEN 'Unknown' ELSE reasons END AS reasons FROM j
