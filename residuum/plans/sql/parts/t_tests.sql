-- The rows of "moments" (test, n_a, n_b, mean_a, mean_b, var_a, var_b) with t, f, df and p_value.
-- Variances are pooled unless the test is Welch's.
WITH errors AS (
    SELECT *, var_a / n_a AS part_a, var_b / n_b AS part_b,
           nullif(if(test = 'welch', part_a + part_b,
                     ((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2)
                         * (1 / n_a + 1 / n_b)), 0) AS squared_error
    FROM moments
), ratios AS (
    SELECT *, (mean_a - mean_b) / sqrt(squared_error) AS t, t * t AS f, 1 AS d1,
           CASE WHEN t IS NULL THEN NULL
                WHEN test = 'welch'
                THEN squared_error ** 2 / (part_a ** 2 / (n_a - 1) + part_b ** 2 / (n_b - 1))
                ELSE n_a + n_b - 2 END AS df
    FROM errors
)
FROM ({f_tails})
