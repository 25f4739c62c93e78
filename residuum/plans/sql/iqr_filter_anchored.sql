WITH first_step AS (
    SELECT * EXCLUDE (q)
    FROM (SELECT *, quantile_cont(taxvaluedollarcnt, [0.25, 0.75]) OVER () AS q FROM ({roll}))
    WHERE structuretaxvaluedollarcnt > q[1] - 1.5 * (q[2] - q[1])
      AND structuretaxvaluedollarcnt < q[2] + 1.5 * (q[2] - q[1])
)
SELECT id, taxvaluedollarcnt, structuretaxvaluedollarcnt, landtaxvaluedollarcnt
FROM (SELECT *, quantile_cont(taxvaluedollarcnt, [0.25, 0.75]) OVER () AS q FROM first_step)
WHERE landtaxvaluedollarcnt > q[1] - 1.5 * (q[2] - q[1])
  AND landtaxvaluedollarcnt < q[2] + 1.5 * (q[2] - q[1])
