SELECT id, parcelid, propertylandusetypeid, latitude, longitude, logerror, transactiondate,
       strftime(transactiondate, '%Y-%m') AS sale_month
FROM ({roll}) JOIN ({sales}) USING (parcelid)
WHERE transactiondate BETWEEN DATE '2017-05-01' AND DATE '2017-08-31'
  AND propertylandusetypeid IN (261, 262, 263, 264, 265, 266, 279)
  AND latitude IS NOT NULL AND longitude IS NOT NULL
