WITH placed AS (
    SELECT {grid_bins}
    FROM (SELECT sq_footage AS sq_footage_bin,
                 transactiondate - DATE '1970-01-01' AS transactiondate_bin, month AS month_bin,
                 bedrooms AS bedrooms_bin, logerror AS y_bin
          FROM ({training_homes}))
)
SELECT replace(name, '_bin', '') AS x_column, value AS x_bin, y_bin, count(*) AS num_rows
FROM (UNPIVOT placed ON COLUMNS(* EXCLUDE y_bin))
WHERE y_bin IS NOT NULL
GROUP BY ALL
