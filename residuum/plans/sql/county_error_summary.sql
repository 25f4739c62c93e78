SELECT county, count(*) AS n, avg(logerror) AS mean,
       abs(avg(logerror) - sum(sum(logerror)) OVER () / sum(count(*)) OVER ()) AS difference
FROM ({prepare_properties})
GROUP BY county
