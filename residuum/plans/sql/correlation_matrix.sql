WITH numbers AS (
    SELECT * EXCLUDE (id, parcelid, propertycountylandusecode, propertyzoningdesc, transactiondate)
    FROM ({sales}) JOIN ({roll}) USING (parcelid)
)
FROM ({pairwise_correlations})
