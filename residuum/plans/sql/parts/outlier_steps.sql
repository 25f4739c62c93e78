-- Each property once per factor k and outlier step that it reaches. Survivors reach step 5.
WITH RECURSIVE reached AS (
    SELECT id, unnest([1.5, 2, 2.99])::DOUBLE AS k, 1 AS step,
           [calculatedfinishedsquarefeet, taxvaluedollarcnt, bedroomcnt, bathroomcnt] AS x
    FROM ({roll})
    UNION ALL
    SELECT id, k, step + 1, x
    FROM reached
    JOIN (SELECT k, quantile_cont(x[step], [0.25, 0.75]) AS q FROM reached GROUP BY k) USING (k)
    WHERE x[step] > q[1] - k * (q[2] - q[1]) AND x[step] < q[2] + k * (q[2] - q[1])
)
FROM reached
