SELECT line_id, file_name, fits AS accepted, if(fits, parcel, NULL) AS parcelid,
       if(fits, error, NULL) AS logerror, if(fits, sold_on, NULL) AS transactiondate
FROM ({checked_lines})
WHERE NOT skipped
