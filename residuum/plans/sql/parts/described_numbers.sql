-- The statistics of each column of "numbers".
SELECT name AS column_name, value[1]::BIGINT AS n, value[2] AS mean, value[3] AS std,
       value[4] AS min_value, value[5] AS q1, value[6] AS median, value[7] AS q3,
       value[8] AS max_value
FROM (UNPIVOT (
    SELECT [count(COLUMNS(*)), avg(COLUMNS(*)), stddev_samp(COLUMNS(*)), min(COLUMNS(*)),
            quantile_cont(COLUMNS(*), 0.25), median(COLUMNS(*)), quantile_cont(COLUMNS(*), 0.75),
            max(COLUMNS(*))]
    FROM numbers
) ON COLUMNS(*))
