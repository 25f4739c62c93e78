WITH cohorts AS (
    SELECT '' AS comparison, 'welch' AS test,
           if(fips = 6037, logerror, NULL) AS a, if(fips = 6059, logerror, NULL) AS b
    FROM (FROM ({scored_sales}) UNION ALL BY NAME SELECT NULL AS id)
)
SELECT n_a, n_b, mean_a, mean_b, t AS statistic, df, p_value FROM ({cohort_tests})
