WITH described AS (
    SELECT 'properties_2017' AS table_name, column_name, row_number() OVER () AS place, column_type
    FROM (DESCRIBE properties_2017)
    UNION ALL
    SELECT 'predictions_2017', column_name, row_number() OVER (), column_type
    FROM (DESCRIBE predictions_2017)
), counted AS (
    SELECT 'properties_2017' AS table_name, name AS column_name, value
    FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(*)] FROM ({roll})) ON COLUMNS(*))
    UNION ALL
    SELECT 'predictions_2017', name, value
    FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(*)] FROM ({sales})) ON COLUMNS(*))
)
SELECT table_name, column_name, place::INT AS position,
       replace(lower(column_type), 'varchar', 'string') AS data_type,
       column_type IN ('BIGINT', 'DOUBLE') AS is_numeric, value[1] AS non_null,
       value[2] AS num_rows, (count(*) OVER (PARTITION BY table_name))::INT AS num_columns
FROM described JOIN counted USING (table_name, column_name)
