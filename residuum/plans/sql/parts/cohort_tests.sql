-- One test per comparison and test of "cohorts", whose columns a and b hold the two samples.
-- Levene's test compares the distances from the medians.
WITH centres AS (
    SELECT comparison, test, median(a) AS median_a, median(b) AS median_b FROM cohorts GROUP BY ALL
), measured AS (
    SELECT centres.*, if(test = 'levene', abs(a - median_a), a) AS u,
           if(test = 'levene', abs(b - median_b), b) AS v
    FROM cohorts JOIN centres USING (comparison, test)
), moments AS (
    SELECT comparison, test, median_a, median_b, count(u) AS n_a, count(v) AS n_b,
           avg(u) AS mean_a, avg(v) AS mean_b, var_samp(u) AS var_a, var_samp(v) AS var_b
    FROM measured GROUP BY ALL
)
FROM ({t_tests})
