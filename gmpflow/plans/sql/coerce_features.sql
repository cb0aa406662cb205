-- Model features and prices as doubles with null and NaN as 0.
SELECT seq
     , coalesce(CASE WHEN isnan(CAST(CAST(issue_price AS VARCHAR) AS DOUBLE)) THEN 0 ELSE issue_price END, 0) AS issue_price
     , coalesce(CASE WHEN isnan(CAST(CAST(listing_price AS VARCHAR) AS DOUBLE)) THEN 0 ELSE listing_price END, 0) AS listing_price
     , coalesce(CASE WHEN isnan(CAST(CAST(gmp AS VARCHAR) AS DOUBLE)) THEN 0 ELSE gmp END, 0) AS gmp
     , coalesce(CASE WHEN isnan(CAST(CAST(ipo_size_cr AS VARCHAR) AS DOUBLE)) THEN 0 ELSE ipo_size_cr END, 0) AS ipo_size_cr
     , coalesce(CASE WHEN isnan(CAST(CAST(sub_qib AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_qib END, 0) AS sub_qib
     , coalesce(CASE WHEN isnan(CAST(CAST(sub_nii AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_nii END, 0) AS sub_nii
     , coalesce(CASE WHEN isnan(CAST(CAST(sub_retail AS VARCHAR) AS DOUBLE)) THEN 0 ELSE sub_retail END, 0) AS sub_retail
     , coalesce(CASE WHEN isnan(nifty_trend_30d) THEN 0 ELSE nifty_trend_30d END, 0) AS nifty_trend_30d
     , coalesce(CASE WHEN isnan(CAST(CAST(current_vix AS VARCHAR) AS DOUBLE)) THEN 0 ELSE current_vix END, 0) AS current_vix
     , coalesce(CASE WHEN isnan(CAST(CAST(gmp_momentum AS VARCHAR) AS DOUBLE)) THEN 0 ELSE gmp_momentum END, 0) AS gmp_momentum
     , coalesce(CAST(sector_bonus AS DOUBLE), 0) AS sector_bonus
FROM ipo_master
