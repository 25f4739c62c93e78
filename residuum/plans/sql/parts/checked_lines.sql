-- Every delivered line, with whether it is skipped or fits, and the values that it holds.
SELECT line_id, file_name, line_no = 1 OR trim(line_text, ' ') = '' AS skipped,
       bool_and(width = 3 AND (field IS NULL OR CASE position
           WHEN 1 THEN as_bigint IS NOT NULL AND field[1] NOT IN ('+', '-')
           WHEN 2 THEN as_double IS NOT NULL OR field = 'NaN'
           ELSE as_date IS NOT NULL END)) AS fits,
       max(as_bigint) FILTER (position = 1) AS parcel,
       max(as_double) FILTER (position = 2) AS error,
       max(as_date) FILTER (position = 3) AS sold_on
FROM ({csv_fields})
GROUP BY ALL
