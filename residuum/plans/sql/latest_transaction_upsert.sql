WITH offered AS (
    SELECT parcelid, transactiondate, logerror, false AS is_new FROM ({sales})
    UNION ALL
    SELECT parcelid, transactiondate, logerror, true FROM ({csv_transactions_load})
)
SELECT parcelid, transactiondate, logerror,
       CASE WHEN bool_and(is_new) OVER (PARTITION BY parcelid) THEN 'inserted'
            WHEN is_new THEN 'updated' ELSE 'kept' END AS outcome
FROM offered
WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY parcelid ORDER BY transactiondate DESC, logerror DESC NULLS LAST, is_new
) = 1
