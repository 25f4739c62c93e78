WITH {cleaning_steps},
filled AS (
    SELECT * REPLACE (
        coalesce(unitcnt, 1) AS unitcnt,
        coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc,
        coalesce(lotsizesquarefeet, 7313) AS lotsizesquarefeet,
        coalesce(buildingqualitytypeid, 6) AS buildingqualitytypeid
    ), (SELECT list(name) || ['id'] FROM dense) AS names
    FROM null_rows
), masked AS (
    SELECT CASE WHEN list_contains(names, alias(COLUMNS(*))) THEN COLUMNS(*) END FROM filled
)
SELECT id, bathroomcnt AS bathrooms, bedroomcnt AS bedrooms, buildingqualitytypeid,
       calculatedfinishedsquarefeet AS sq_footage, fips, latitude, longitude, lotsizesquarefeet,
       propertylandusetypeid, rawcensustractandblock, regionidcity, regionidcounty, regionidzip,
       roomcnt, unitcnt, yearbuilt AS yr_built, structuretaxvaluedollarcnt,
       taxvaluedollarcnt AS tax_value, assessmentyear, landtaxvaluedollarcnt, taxamount, logerror,
       transactiondate, heatingorsystemdesc, propertylandusedesc, {county_name} AS county
FROM masked
