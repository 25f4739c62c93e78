SELECT row_number() OVER (
           ORDER BY transactiondate NULLS LAST, parcelid NULLS LAST, logerror DESC NULLS LAST
       ) AS position,
       transactiondate, parcelid, logerror
FROM ({sales})
