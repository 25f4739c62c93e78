-- The roll's numeric columns, as doubles.
SELECT COLUMNS(* EXCLUDE (id, propertycountylandusecode, propertyzoningdesc))::DOUBLE FROM ({roll})
