SELECT side,
       row_number() OVER (
           PARTITION BY side
           ORDER BY if(side = 'highest', -logerror, logerror), id, transactiondate NULLS LAST
       )::INT AS position,
       id, parcelid, transactiondate, logerror, calculatedfinishedsquarefeet, taxvaluedollarcnt
FROM (SELECT *, unnest(['highest', 'lowest']) AS side FROM ({scored_sales}))
QUALIFY position <= 5
