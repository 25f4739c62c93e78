WITH home_checks AS (
    SELECT count(parcelid) OVER (PARTITION BY parcelid) > 1 AS repeated_parcel,
           latitude IS NULL OR longitude IS NULL AS unlocated,
           NOT EXISTS (FROM predictions_2017 other WHERE other.parcelid = home.parcelid) AS unsold,
           NOT EXISTS (FROM unique_properties other WHERE other.parcelid = home.parcelid)
               AS unregistered,
           airconditioningtypeid NOT IN (SELECT #1 FROM airconditioningtype) AS airconditioningtype,
           architecturalstyletypeid NOT IN (SELECT #1 FROM architecturalstyletype)
               AS architecturalstyletype,
           buildingclasstypeid NOT IN (SELECT #1 FROM buildingclasstype) AS buildingclasstype,
           heatingorsystemtypeid NOT IN (SELECT #1 FROM heatingorsystemtype) AS heatingorsystemtype,
           propertylandusetypeid NOT IN (SELECT #1 FROM propertylandusetype) AS propertylandusetype,
           storytypeid NOT IN (SELECT #1 FROM storytype) AS storytype,
           typeconstructiontypeid NOT IN (SELECT #1 FROM typeconstructiontype)
               AS typeconstructiontype
    FROM ({roll}) home
), sale_checks AS (
    SELECT NOT EXISTS (FROM properties_2017 other WHERE other.parcelid = sale.parcelid) AS orphan,
           transactiondate IS NULL AS undated
    FROM predictions_2017 sale
), parcel_checks AS (
    SELECT count(*) > 1 AS tied_latest FROM ({latest_sales}) GROUP BY parcelid
), totals AS (
    SELECT *
    FROM (SELECT [count(nullif(COLUMNS(*), false)), count(*)] FROM home_checks)
    POSITIONAL JOIN (SELECT [count(nullif(COLUMNS(*), false)), count(*)] FROM sale_checks)
    POSITIONAL JOIN (SELECT [count(nullif(COLUMNS(*), false)), count(*)] FROM parcel_checks)
)
SELECT name AS check_name, value[1] AS num_found, value[2] AS num_checked
FROM (UNPIVOT totals ON COLUMNS(*))
