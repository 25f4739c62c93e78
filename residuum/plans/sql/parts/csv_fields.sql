-- Every field of every delivered line, with what it can be read as.
WITH parts AS (
    SELECT *, len(string_split(line_text, ',')) AS width,
           trim(unnest(string_split(line_text, ',')), ' ') AS part,
           generate_subscripts(string_split(line_text, ','), 1)::INT AS position
    FROM prediction_csv_lines
), fields AS (
    SELECT *, nullif(if(part LIKE '"%"', part[2:-2], part), '') AS field FROM parts
)
SELECT *,
       if(field SIMILAR TO '[+-]?[0-9]+', TRY_CAST(field AS BIGINT), NULL) AS as_bigint,
       if(field SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
              AND isfinite(TRY_CAST(field AS DOUBLE)),
          TRY_CAST(field AS DOUBLE), NULL) AS as_double,
       if(field SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND field >= '0001',
          TRY_CAST(field AS DATE), NULL) AS as_date
FROM fields
