SELECT file_name, position,
       CASE count(nullif(field, 'NaN'))
           WHEN 0 THEN NULL
           WHEN count(as_bigint) THEN 'bigint'
           WHEN count(as_double) THEN 'double'
           WHEN count(as_date) THEN 'date'
           ELSE 'string' END AS inferred_type,
       count(nullif(field, 'NaN')) AS num_values, count(*) - num_values AS num_missing
FROM ({csv_fields})
WHERE line_no <> 1 AND width = 3
GROUP BY file_name, position
