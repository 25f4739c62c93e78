WITH {cleaning_steps},
survivors AS (
    SELECT 1 AS position, id, logerror FROM extracted
    UNION ALL SELECT 2, id, logerror FROM land_use
    UNION ALL SELECT 3, id, logerror FROM candidates
    UNION ALL SELECT 4, id, logerror FROM candidates
    UNION ALL SELECT 5, id, logerror FROM sparse_rows
    UNION ALL SELECT 6, id, logerror FROM iqr_area
    UNION ALL SELECT 7, id, logerror FROM iqr_tax_value
    UNION ALL SELECT 8, id, logerror FROM iqr_bedrooms
    UNION ALL SELECT 9, id, logerror FROM iqr_bathrooms
    UNION ALL SELECT 10, id, logerror FROM null_rows
), stages AS (
    SELECT unnest(['extract', 'land_use', 'rooms_units_area', 'sparse_columns', 'sparse_rows',
                   'iqr_area', 'iqr_tax_value', 'iqr_bedrooms', 'iqr_bathrooms', 'null_rows'])
               AS stage,
           unnest(range(1, 11))::INT AS position
)
SELECT stage, position, count(id) AS num_rows, count(DISTINCT id) AS num_ids,
       CASE WHEN position <= 3 THEN 44
            WHEN position <= 5 THEN (SELECT count(*) FROM dense)
            ELSE (SELECT count(*) + 1 FROM dense WHERE kept) END::INT AS num_columns,
       avg(logerror) AS mean_logerror
FROM stages LEFT JOIN survivors USING (position)
GROUP BY stage, position
