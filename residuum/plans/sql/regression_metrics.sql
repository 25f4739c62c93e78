WITH residuals AS (
    SELECT logerror, unnest(['zero', 'county_mean', 'zip_mean']) AS model,
           logerror - unnest([0, avg(logerror) OVER (PARTITION BY fips),
                              avg(logerror) OVER (PARTITION BY regionidzip)]) AS residual
    FROM ({scored_sales})
)
SELECT entry_no, model, count(residual) AS n, sqrt(avg(residual ** 2)) AS rmse,
       1 - var_pop(residual) / nullif(var_pop(logerror), 0) AS explained_variance,
       1 - avg(residual ** 2) / nullif(var_pop(logerror), 0) AS r2
FROM (VALUES (1, 'zero'), (2, 'county_mean'), (3, 'zip_mean'), (4, 'zero')) entries(entry_no, model)
LEFT JOIN residuals USING (model)
GROUP BY entry_no, model
