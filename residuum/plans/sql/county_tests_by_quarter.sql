WITH samples AS (
    SELECT month_bins, county, count(*) AS n, avg(logerror) AS mean, var_samp(logerror) AS var
    FROM ({training_homes}) GROUP BY ALL
), moments AS (
    SELECT 'welch' AS test, a.month_bins, a.county AS county_a, b.county AS county_b, a.n AS n_a,
           b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b, a.var AS var_a, b.var AS var_b
    FROM samples a JOIN samples b ON a.month_bins = b.month_bins AND a.county < b.county
)
SELECT month_bins, county_a, county_b, n_a, n_b, mean_a, mean_b, t AS t_statistic, df, p_value
FROM ({t_tests})
