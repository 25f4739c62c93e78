SELECT parcelid, transactiondate, logerror,
       count(*) OVER (PARTITION BY parcelid) - 1 AS num_dropped
FROM ({sales})
WHERE parcelid IS NOT NULL AND year(transactiondate) = 2017
QUALIFY row_number() OVER (
    PARTITION BY parcelid ORDER BY transactiondate DESC, logerror DESC NULLS LAST
) = 1
