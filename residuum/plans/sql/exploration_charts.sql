WITH homes AS MATERIALIZED ({exploration_splits}),
cells AS (
    SELECT 'all' AS scope, name, value
    FROM (UNPIVOT (SELECT bathrooms, bedrooms, buildingqualitytypeid, sq_footage, fips FROM homes)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'train', name, value
    FROM (UNPIVOT (SELECT bedrooms, month::DOUBLE AS month,
                          (transactiondate - DATE '1970-01-01')::DOUBLE AS transactiondate
                   FROM homes WHERE split = 'train') ON COLUMNS(*))
), ranges AS (
    SELECT scope, name, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS lo, max(value) + margin AS hi
    FROM cells WHERE name <> 'month' GROUP BY scope, name
), bins AS (
    SELECT scope, name, margin, bin, lo + bin * ((hi - lo) / 10) AS lower_edge,
           if(bin = 9, hi, lo + (bin + 1) * ((hi - lo) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges)
), bands AS (
    SELECT 'all' AS scope, 'sq_footage' AS name, unnest(range(5))::INT AS bin,
           unnest([0, 1000, 2000, 3000, 4000]) AS lo, unnest([1000, 2000, 3000, 4000, 10000]) AS hi
    UNION ALL
    SELECT 'train', 'month', unnest(range(4))::INT, unnest([0, 3, 6, 9]), unnest([3, 6, 9, 12])
), samples AS (
    SELECT bedrooms AS curve, logerror FROM homes WHERE split = 'train'
), grid AS (
    SELECT *, lo - 2 * h + point * (hi - lo + 4 * h) / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point FROM ({bandwidths}))
)
SELECT 'histogram' AS kind, scope, name AS column_name, bin AS position, lower_edge, upper_edge,
       count(*) FILTER (
           if(margin > 0, bin = 5, value >= lower_edge AND (value < upper_edge OR bin = 9))
       ) AS num_rows,
       NULL::DOUBLE AS x, NULL::DOUBLE AS density
FROM bins JOIN cells USING (scope, name)
GROUP BY scope, name, bin, lower_edge, upper_edge
UNION ALL
SELECT 'bar', scope, name, bin, lo, hi, count(*) FILTER (value > lo AND value <= hi), NULL, NULL
FROM bands LEFT JOIN cells USING (scope, name)
GROUP BY scope, name, bin, lo, hi
UNION ALL
SELECT 'violin', 'train', 'bedrooms', (row_number() OVER (ORDER BY curve, point) - 1)::INT,
       curve, curve, n, x, density
FROM ({kernel_densities})
