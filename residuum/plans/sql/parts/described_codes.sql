-- The rows of "coded" with the description from each lookup.
SELECT coded.*, airconditioningdesc, architecturalstyledesc, buildingclassdesc, heatingorsystemdesc,
       propertylandusedesc, storydesc, typeconstructiondesc
FROM coded
LEFT JOIN airconditioningtype USING (airconditioningtypeid)
LEFT JOIN architecturalstyletype USING (architecturalstyletypeid)
LEFT JOIN buildingclasstype USING (buildingclasstypeid)
LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid)
LEFT JOIN propertylandusetype USING (propertylandusetypeid)
LEFT JOIN storytype USING (storytypeid)
LEFT JOIN typeconstructiontype USING (typeconstructiontypeid)
