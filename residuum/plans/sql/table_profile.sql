WITH homes AS MATERIALIZED (SELECT * EXCLUDE (id) FROM ({prepare_properties})),
binned AS (
    SELECT COLUMNS(* EXCLUDE (transactiondate, heatingorsystemdesc, propertylandusedesc,
                              county))::DOUBLE,
           (transactiondate - DATE '1970-01-01')::DOUBLE AS transactiondate
    FROM homes
),
numbers AS (SELECT * EXCLUDE (transactiondate) FROM binned),
gaps AS (
    SELECT count_if(value) AS missing
    FROM (UNPIVOT (SELECT row_number() OVER () AS row_no, COLUMNS(*) IS NULL FROM homes)
          ON COLUMNS(* EXCLUDE row_no))
    GROUP BY row_no
)
SELECT 'shape' AS section, '*' AS column_name, unnest(['rows', 'columns']) AS item,
       unnest([count(*), 26])::DOUBLE AS value
FROM homes
UNION ALL
SELECT 'nulls', name, unnest(['present', 'missing', 'percent_missing']),
       unnest([value[1], value[2] - value[1], 100 * (value[2] - value[1]) / nullif(value[2], 0)])
FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(*)] FROM homes) ON COLUMNS(*))
UNION ALL
SELECT 'row_nulls', '*', missing::VARCHAR, count(*) FROM gaps GROUP BY missing
UNION ALL
SELECT 'describe', column_name, unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']),
       unnest([n, mean, std, min_value, q1, median, q3, max_value])
FROM ({described_numbers})
UNION ALL
SELECT 'values', name, value, count(*)
FROM (UNPIVOT homes ON heatingorsystemdesc, propertylandusedesc, county)
GROUP BY name, value
UNION ALL
SELECT 'bins', column_name, bin::VARCHAR, num_rows FROM ({right_closed_bins})
