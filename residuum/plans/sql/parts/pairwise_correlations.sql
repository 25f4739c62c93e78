-- Every two columns of "numbers" in both orders, on the rows where both are present.
WITH padded AS (
    SELECT row_number() OVER () AS row_no, COLUMNS(*)::DOUBLE
    FROM (FROM numbers UNION ALL BY NAME SELECT NULL AS logerror)
), cells AS MATERIALIZED (
    FROM padded UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE row_no)))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n,
       if(regr_sxx(a.value, b.value) > 0 AND regr_syy(a.value, b.value) > 0,
          corr(a.value, b.value), NULL) AS r
FROM cells a JOIN cells b USING (row_no)
GROUP BY ALL
