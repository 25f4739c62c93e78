-- The ANOVA of "observations" (factor, level, x) for each of "factors".
WITH levels AS (
    SELECT factor, count(*) AS size, avg(x) AS mean, var_pop(x) AS var,
           sum(sum(x)) OVER whole / sum(count(*)) OVER whole AS overall
    FROM observations
    WHERE level IS NOT NULL
    GROUP BY factor, level
    WINDOW whole AS (PARTITION BY factor)
), ratios AS (
    SELECT factor, coalesce(sum(size), 0)::BIGINT AS n, count(size) AS num_groups,
           if(num_groups > 1, num_groups - 1, NULL) AS d1, nullif(n - num_groups, 0) AS df,
           (sum(size * (mean - overall) ** 2) / d1) / (nullif(sum(size * var), 0) / df) AS f
    FROM factors LEFT JOIN levels USING (factor)
    GROUP BY factor
)
SELECT factor, n, num_groups, f AS f_statistic, p_value FROM ({f_tails})
