WITH samples AS MATERIALIZED (SELECT county AS curve, logerror FROM ({training_homes})),
grid AS (
    SELECT *, lo - 3 * h + point * (hi - lo + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM ({bandwidths}))
)
SELECT curve AS county, point, x, density * n / (SELECT count(*) FROM samples) AS density
FROM ({kernel_densities})
