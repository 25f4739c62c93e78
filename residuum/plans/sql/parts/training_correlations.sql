WITH numbers AS (
    SELECT * EXCLUDE (id, transactiondate, heatingorsystemdesc, propertylandusedesc, county,
                      sq_footage_bins, month_bins, split)
    FROM ({training_homes})
)
FROM ({pairwise_correlations})
