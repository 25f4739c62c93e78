WITH cohorts AS (
    SELECT '' AS comparison, 'levene' AS test, if(bedroomcnt <= 5, logerror, NULL) AS a,
           if(month(transactiondate) > 5, logerror, NULL) AS b
    FROM (FROM ({scored_sales}) UNION ALL BY NAME SELECT NULL AS id)
)
SELECT n_a, n_b, median_a, median_b, f AS statistic, df, p_value FROM ({cohort_tests})
