WITH cities AS (
    SELECT regionidcity AS city, count(*) AS n, avg(logerror) AS mean, var_samp(logerror) AS var
    FROM ({scored_sales}) GROUP BY ALL
), moments AS (
    SELECT 'welch' AS test, a.city AS city_a, b.city AS city_b, a.n AS n_a, b.n AS n_b,
           a.mean AS mean_a, b.mean AS mean_b, a.var AS var_a, b.var AS var_b
    FROM cities a JOIN cities b ON a.city < b.city
)
SELECT city_a, city_b, n_a, n_b, mean_a, mean_b, t AS t_statistic, df, p_value FROM ({t_tests})
