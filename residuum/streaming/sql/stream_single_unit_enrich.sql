SELECT id, parcelid, transactiondate, logerror, home.* EXCLUDE (id, parcelid)
FROM ({sales}) JOIN ({single_unit_homes}) home USING (parcelid)
