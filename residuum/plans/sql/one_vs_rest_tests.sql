WITH errors AS MATERIALIZED (SELECT regionidcity AS city, logerror FROM ({scored_sales})),
cohorts AS (
    SELECT comparison, 'levene' AS test, if(city = comparison, logerror, NULL) AS a,
           if(city = comparison, NULL, logerror) AS b
    FROM (SELECT *, unnest((SELECT list_distinct(list(city)) FROM errors)) AS comparison
          FROM errors)
)
SELECT comparison AS regionidcity, n_a AS n_group, n_b AS n_rest, median_a AS median_group,
       median_b AS median_rest, f AS statistic, p_value
FROM ({cohort_tests})
