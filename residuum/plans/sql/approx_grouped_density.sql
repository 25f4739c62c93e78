WITH samples AS MATERIALIZED (SELECT county AS curve, logerror FROM ({scored_sales})),
grid AS (
    SELECT *, -0.75 + point * 1.5 / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM ({bandwidths}))
)
SELECT curve AS county, point, x, n, density * n / (SELECT count(*) FROM samples) AS density
FROM ({kernel_densities})
