SELECT split, count(*) AS n, prediction, avg(logerror - prediction) AS mean_residual,
       sqrt(avg((logerror - prediction) ** 2)) AS rmse
FROM (SELECT *, avg(logerror) FILTER (split = 'train') OVER () AS prediction
      FROM ({exploration_splits}))
GROUP BY split, prediction
