WITH placed AS (
    SELECT {month_band} AS month_bins, county, {grid_bins}
    FROM (SELECT *, logerror AS y_bin FROM ({scored_sales}) WHERE transactiondate IS NOT NULL)
)
SELECT *, count(*) AS num_rows FROM placed GROUP BY ALL
