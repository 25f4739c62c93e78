WITH homes AS (
    -- The row of nulls keeps every comparison in the result when there are no homes.
    FROM ({exploration_splits}) UNION ALL BY NAME SELECT NULL AS id
), halves AS (
    UNPIVOT (
        SELECT if(split = 'train', logerror, NULL) AS error, coalesce(COLUMNS('<=|^[A-Z]'), false)
        FROM (SELECT split, logerror,
                     sq_footage <= 1000 AS "sq_footage<=1000",
                     sq_footage <= 2000 AS "sq_footage<=2000",
                     sq_footage <= 3000 AS "sq_footage<=3000",
                     sq_footage <= 4000 AS "sq_footage<=4000", month <= 6 AS "month<=6",
                     bedrooms <= 4 AS "bedrooms<=4", bedrooms <= 5 AS "bedrooms<=5",
                     county = 'Los Angeles' AS "Los Angeles", county = 'Orange' AS "Orange",
                     county = 'Ventura' AS "Ventura"
              FROM homes)
    ) ON COLUMNS(* EXCLUDE error)
), cohorts AS (
    SELECT name AS comparison,
           unnest(CASE WHEN name LIKE 'sq%' THEN ['levene', 'welch']
                       WHEN name = 'month<=6' THEN ['levene', 'student']
                       WHEN name = 'bedrooms<=4' THEN ['student'] ELSE ['levene'] END) AS test,
           if(value, error, NULL) AS a, if(value, NULL, error) AS b
    FROM halves
    UNION ALL
    SELECT pair, 'welch', if(county = split_part(pair, '|', 1), logerror, NULL),
           if(county = split_part(pair, '|', 2), logerror, NULL)
    FROM (SELECT *, unnest(['Los Angeles|Orange', 'Ventura|Orange', 'Los Angeles|Ventura']) AS pair
          FROM homes)
)
SELECT comparison, test, n_a, n_b, if(test = 'levene', f, t) AS statistic, df, p_value
FROM ({cohort_tests})
