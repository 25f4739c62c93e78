SELECT name AS column_name, value AS num_rows_missing,
       100 * value / (SELECT nullif(count(*), 0) FROM properties_2017) AS percent_rows_missing
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE id)) FROM ({roll})) ON COLUMNS(*))
