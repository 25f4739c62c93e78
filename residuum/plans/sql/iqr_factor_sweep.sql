WITH steps AS (
    SELECT k, step, count(id) AS rows_in,
           quantile_cont(x[step], 0.25) AS q1, quantile_cont(x[step], 0.75) AS q3
    FROM (SELECT k, unnest(range(1, 6))::INT AS step
          FROM (SELECT unnest([1.5, 2, 2.99])::DOUBLE AS k))
    LEFT JOIN ({outlier_steps}) USING (k, step)
    GROUP BY k, step
)
SELECT k, step,
       ['calculatedfinishedsquarefeet', 'taxvaluedollarcnt', 'bedroomcnt', 'bathroomcnt'][step]
           AS column_name,
       rows_in, q1, q3, q1 - k * (q3 - q1) AS lower_bound, q3 + k * (q3 - q1) AS upper_bound,
       lead(rows_in) OVER (PARTITION BY k ORDER BY step) AS rows_out
FROM steps
QUALIFY step < 5
