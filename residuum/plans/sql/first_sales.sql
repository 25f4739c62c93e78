SELECT * FROM ({sales})
WHERE parcelid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY parcelid ORDER BY transactiondate NULLS LAST, logerror NULLS LAST
) = 1
