-- All sales on their parcel's greatest date.
SELECT * FROM ({sales})
WHERE parcelid IS NOT NULL
QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid)
