SELECT column_a AS row_name, column_b AS column_name, r
FROM ({training_correlations})
WHERE column_a > column_b
