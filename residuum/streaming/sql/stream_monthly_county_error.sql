SELECT county, date_trunc('month', transactiondate)::DATE AS month_start, count(*) AS n,
       avg(logerror) AS mean, stddev_samp(logerror) AS std, avg(abs(logerror)) AS mean_abs
FROM ({scored_sales})
WHERE transactiondate IS NOT NULL
GROUP BY ALL
