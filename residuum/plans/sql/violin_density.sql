WITH samples AS MATERIALIZED (
    SELECT [name, value] AS curve, logerror
    FROM (UNPIVOT (SELECT sq_footage_bins, month_bins, logerror FROM ({training_homes}))
          ON sq_footage_bins, month_bins)
), grid AS (
    SELECT *, lo - 2 * h + point * (hi - lo + 4 * h) / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point FROM ({bandwidths}))
)
SELECT curve[1] AS grouped_by, curve[2] AS label, point, x, density FROM ({kernel_densities})
