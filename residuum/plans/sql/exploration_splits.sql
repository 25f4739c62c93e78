SELECT *,
       CASE WHEN sq_footage <= 0 THEN NULL
            WHEN sq_footage <= 1000 THEN '(0, 1000]'
            WHEN sq_footage <= 2000 THEN '(1000, 2000]'
            WHEN sq_footage <= 3000 THEN '(2000, 3000]'
            WHEN sq_footage <= 4000 THEN '(3000, 4000]'
            WHEN sq_footage <= 10000 THEN '(4000, 10000]' END AS sq_footage_bins,
       month(transactiondate) AS month, {month_band} AS month_bins, {split_name} AS split
FROM ({prepare_properties})
