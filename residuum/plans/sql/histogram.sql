WITH cells AS (
    UNPIVOT (SELECT bathroomcnt, bedroomcnt, buildingqualitytypeid, calculatedfinishedsquarefeet,
                    fips FROM ({roll})) ON COLUMNS(*)
), ranges AS (
    SELECT name, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS lo, max(value) + margin AS hi
    FROM cells GROUP BY name
), bins AS (
    SELECT name, margin, bin, lo + bin * ((hi - lo) / 10) AS lower_edge,
           if(bin = 9, hi, lo + (bin + 1) * ((hi - lo) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges)
)
SELECT name AS column_name, bin, lower_edge, upper_edge,
       count(*) FILTER (
           if(margin > 0, bin = 5, value >= lower_edge AND (value < upper_edge OR bin = 9))
       ) AS num_rows
FROM bins JOIN cells USING (name)
GROUP BY ALL
