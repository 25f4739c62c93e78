SELECT regionidzip AS region, count(*) AS n, avg(logerror) AS mean,
       abs(avg(logerror) - sum(sum(logerror)) OVER () / sum(count(*)) OVER ()) AS difference
FROM ({scored_sales})
GROUP BY regionidzip
QUALIFY regionidzip IS NOT NULL
