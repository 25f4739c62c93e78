SELECT column_a AS column_name, r,
       row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, column_a)::INT AS position
FROM ({training_correlations})
WHERE column_b = 'logerror'
