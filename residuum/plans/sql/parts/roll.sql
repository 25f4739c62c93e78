-- The property roll, with NaN as null.
SELECT CASE WHEN NOT (typeof(COLUMNS(*)) = 'DOUBLE' AND isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)))
            THEN COLUMNS(*) END
FROM properties_2017
