SELECT period, count(*) AS n, quantile_cont(logerror, 0.25) AS q1, median(logerror) AS median,
       quantile_cont(logerror, 0.75) AS q3
FROM (SELECT unnest(['all', strftime(transactiondate, '%Y-%m')]) AS period, logerror FROM ({sales}))
WHERE period IS NOT NULL AND logerror IS NOT NULL
GROUP BY period
