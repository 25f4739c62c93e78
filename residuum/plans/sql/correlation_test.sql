WITH numbers AS (
    SELECT latitude, longitude, sq_footage, bedrooms, logerror FROM ({training_homes})
), ratios AS (
    SELECT column_a AS feature, n, r, 1 AS d1, if(n > 2 AND abs(r) < 1, n - 2, NULL) AS df,
           r * sqrt(df / (1 - r * r)) AS t, t * t AS f
    FROM ({pairwise_correlations})
    WHERE column_b = 'logerror' AND column_a <> 'logerror'
)
SELECT feature, (SELECT count(*) FROM numbers) AS n, r, t AS t_statistic, p_value,
       p_value < 0.05 AS rejected
FROM ({f_tails})
