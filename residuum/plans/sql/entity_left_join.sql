SELECT id, home.parcelid, logerror, transactiondate,
       sale.parcelid IS NOT NULL AS has_transaction, entry.parcelid IS NOT NULL AS is_registered
FROM properties_2017 home
LEFT JOIN ({sales}) sale ON sale.parcelid = home.parcelid
LEFT JOIN unique_properties entry ON entry.parcelid = home.parcelid
