SELECT parcelid, transactiondate, count(*) AS num_tied,
       (sum(count(*)) OVER (PARTITION BY parcelid))::BIGINT AS num_transactions,
       min(logerror) AS min_logerror, max(logerror) AS max_logerror
FROM ({sales})
WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
GROUP BY parcelid, transactiondate
QUALIFY transactiondate = max(transactiondate) OVER (PARTITION BY parcelid)
