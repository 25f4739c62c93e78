WITH ends AS (
    SELECT 'properties_2017' AS table_name, *
    FROM (UNPIVOT (SELECT [min(COLUMNS(* EXCLUDE id)), max(COLUMNS(* EXCLUDE id))]::VARCHAR[]
                   FROM ({roll})) ON COLUMNS(*))
    UNION ALL
    SELECT 'predictions_2017', *
    FROM (UNPIVOT (SELECT [min(COLUMNS(*)), max(COLUMNS(*))]::VARCHAR[] FROM ({sales}))
          ON COLUMNS(*))
), kinds AS (
    SELECT *, name IN ('propertycountylandusecode', 'propertyzoningdesc', 'transactiondate')
               AS is_text
    FROM ends
)
SELECT table_name, name AS column_name,
       if(is_text, NULL, value[1])::DOUBLE AS min_number,
       if(is_text, NULL, value[2])::DOUBLE AS max_number,
       if(is_text, value[1], NULL) AS min_text, if(is_text, value[2], NULL) AS max_text
FROM kinds
