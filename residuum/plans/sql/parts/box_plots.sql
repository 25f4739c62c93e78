-- The quartiles and whiskers of each box of "errors" (box, logerror).
WITH boxes AS (
    SELECT box, count(*) AS n, quantile_cont(logerror, 0.25) AS q1, median(logerror) AS median,
           quantile_cont(logerror, 0.75) AS q3
    FROM errors GROUP BY box
), whiskers AS (
    SELECT boxes.*, min(logerror) FILTER (logerror >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
           max(logerror) FILTER (logerror <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
    FROM boxes JOIN errors USING (box) GROUP BY ALL
)
SELECT whiskers.*,
       count(*) FILTER (logerror NOT BETWEEN lower_whisker AND upper_whisker) AS num_outside
FROM whiskers JOIN errors USING (box) GROUP BY ALL
