WITH placed AS (
    SELECT transactiondate, logerror, {grid_bins}
    FROM (SELECT *, transactiondate - DATE '1970-01-01' AS x_bin, logerror AS y_bin FROM ({sales})
          WHERE transactiondate IS NOT NULL AND logerror IS NOT NULL)
)
SELECT x_bin, y_bin, count(*) AS num_rows, min(transactiondate) AS first_day,
       avg(logerror) AS mean_logerror
FROM placed GROUP BY ALL
