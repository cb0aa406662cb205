-- Restaged master: Mature when QIB is above 0, else the stored stage (Early when null).
SELECT seq, new_stage AS data_stage, new_stage IS DISTINCT FROM data_stage AS changed
FROM (
  SELECT seq, data_stage,
         CASE WHEN coalesce(CASE WHEN isnan(CAST(CAST(sub_qib AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_qib END, 0) > 0 THEN 'Mature'
              ELSE coalesce(data_stage, 'Early') END AS new_stage
  FROM ipo_master
)
