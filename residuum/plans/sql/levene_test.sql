WITH factors AS (SELECT 'county' AS factor),
observations AS (
    SELECT 'county' AS factor, county AS level,
           abs(logerror - median(logerror) OVER (PARTITION BY county)) AS x
    FROM (SELECT {county_name} AS county, logerror FROM ({scored_sales}))
)
FROM ({one_way_anova})
