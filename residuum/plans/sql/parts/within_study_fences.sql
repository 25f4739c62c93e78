-- The rows of "fenced" whose x is no outlier, or all of them if its column was dropped as sparse.
SELECT * EXCLUDE (x, name, q1, q3)
FROM (SELECT *, (SELECT quantile_cont(x, 0.25) FROM fenced) AS q1,
                (SELECT quantile_cont(x, 0.75) FROM fenced) AS q3 FROM fenced)
WHERE (x > q1 - 2.99 * (q3 - q1) AND x < q3 + 2.99 * (q3 - q1))
   OR name NOT IN (SELECT name FROM dense)
