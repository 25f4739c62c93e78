-- The steps of the preparation, as named subqueries for a WITH clause.
extracted AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM ({extract_latest})),
land_use AS (FROM extracted WHERE propertylandusetypeid IN (261, 262, 263, 264, 265, 266, 279)),
candidates AS MATERIALIZED (
    FROM land_use
    WHERE bedroomcnt > 0 AND bathroomcnt > 0
      AND (unitcnt <= 1 OR unitcnt IS NULL) AND calculatedfinishedsquarefeet > 350
),
cells AS MATERIALIZED (
    UNPIVOT (SELECT row_no, COLUMNS(* EXCLUDE (row_no, id)) IS NOT NULL FROM candidates)
    ON COLUMNS(* EXCLUDE row_no) INTO NAME name VALUE present
),
dense AS MATERIALIZED (
    SELECT name,
           name NOT IN ('parcelid', 'calculatedbathnbr', 'finishedsquarefeet12', 'fullbathcnt',
                        'heatingorsystemtypeid', 'propertycountylandusecode', 'propertyzoningdesc',
                        'censustractandblock') AS kept
    FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (row_no, id))) FROM candidates) ON COLUMNS(*))
    WHERE value >= round_even((SELECT 0.5::DOUBLE * count(*) FROM candidates), 0)
),
sparse_rows AS MATERIALIZED (
    FROM candidates
    WHERE row_no IN (
        SELECT row_no FROM cells JOIN dense USING (name) GROUP BY row_no
        HAVING count_if(present) >= round_even((SELECT 0.7::DOUBLE * count(*) FROM dense), 0)
    )
),
iqr_area AS MATERIALIZED (
    WITH fenced AS (
        SELECT *, calculatedfinishedsquarefeet AS x, 'calculatedfinishedsquarefeet' AS name
        FROM sparse_rows
    )
    {within_study_fences}
),
iqr_tax_value AS MATERIALIZED (
    WITH fenced AS (SELECT *, taxvaluedollarcnt AS x, 'taxvaluedollarcnt' AS name FROM iqr_area)
    {within_study_fences}
),
iqr_bedrooms AS MATERIALIZED (
    WITH fenced AS (SELECT *, bedroomcnt AS x, 'bedroomcnt' AS name FROM iqr_tax_value)
    {within_study_fences}
),
iqr_bathrooms AS MATERIALIZED (
    WITH fenced AS (SELECT *, bathroomcnt AS x, 'bathroomcnt' AS name FROM iqr_bedrooms)
    {within_study_fences}
),
null_rows AS (
    FROM iqr_bathrooms
    WHERE row_no NOT IN (
        SELECT row_no FROM cells JOIN dense USING (name)
        WHERE kept AND NOT present AND name NOT IN (
            'unitcnt', 'heatingorsystemdesc', 'lotsizesquarefeet', 'buildingqualitytypeid')
    )
)
