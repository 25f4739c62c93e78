-- Ten right-closed bins of each column of "binned".
WITH cells AS (UNPIVOT binned ON COLUMNS(*)),
ranges AS (
    SELECT name, min(value) = max(value) AS constant,
           if(constant, if(min(value) = 0, 0.001, 0.001 * abs(min(value))), 0) AS margin,
           min(value) - margin AS lo, max(value) + margin AS hi
    FROM cells GROUP BY name
), bins AS (
    SELECT name, constant, bin,
           lo + bin * ((hi - lo) / 10) - if(bin = 0 AND NOT constant, 0.001 * (hi - lo), 0)
               AS lower_edge,
           if(bin = 9, hi, lo + (bin + 1) * ((hi - lo) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM ranges)
)
SELECT name AS column_name, bin, lower_edge, upper_edge,
       count(*) FILTER (if(constant, bin = 4, value > lower_edge AND value <= upper_edge))
           AS num_rows
FROM bins JOIN cells USING (name)
GROUP BY ALL
