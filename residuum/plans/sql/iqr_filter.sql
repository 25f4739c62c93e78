SELECT id, x[1] AS calculatedfinishedsquarefeet, x[2] AS taxvaluedollarcnt, x[3] AS bedroomcnt,
       x[4] AS bathroomcnt
FROM ({outlier_steps})
WHERE k = 2.99 AND step = 5
