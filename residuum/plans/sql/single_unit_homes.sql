SELECT id, parcelid, bedroomcnt AS bedrooms, bathroomcnt AS bathrooms,
       calculatedfinishedsquarefeet AS sq_footage, {county_name} AS county, propertylandusedesc,
       coalesce(heatingorsystemdesc, 'None') AS heatingorsystemdesc,
       coalesce(unitcnt, 1) AS unitcnt, coalesce(lotsizesquarefeet, 7313) AS lotsizesquarefeet,
       coalesce(buildingqualitytypeid, 6) AS buildingqualitytypeid
FROM ({roll})
LEFT JOIN propertylandusetype USING (propertylandusetypeid)
LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND propertylandusetypeid IN (261, 262, 263, 264, 265, 266, 279)
  AND bedroomcnt > 0 AND bathroomcnt > 0 AND (unitcnt <= 1 OR unitcnt IS NULL)
  AND calculatedfinishedsquarefeet > 350
