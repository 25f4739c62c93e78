-- The reported sales, with NaN as null.
SELECT parcelid, if(isnan(logerror), NULL, logerror) AS logerror, transactiondate
FROM predictions_2017
