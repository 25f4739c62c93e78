WITH bins AS (
    SELECT 'sq_footage_bins' AS column_name, unnest(range(5))::INT AS bin,
           unnest([0, 1000, 2000, 3000, 4000]) AS lo, unnest([1000, 2000, 3000, 4000, 10000]) AS hi
    UNION ALL
    SELECT 'month_bins', unnest(range(4))::INT, unnest([0, 3, 6, 9]), unnest([3, 6, 9, 12])
), cells AS (
    SELECT 'sq_footage_bins' AS column_name, calculatedfinishedsquarefeet AS x FROM ({roll})
    UNION ALL
    SELECT 'month_bins', month(transactiondate) FROM predictions_2017
)
SELECT column_name, bin, '(' || lo || ', ' || hi || ']' AS label,
       count(*) FILTER (x > lo AND x <= hi) AS num_rows
FROM bins LEFT JOIN cells USING (column_name)
GROUP BY ALL
