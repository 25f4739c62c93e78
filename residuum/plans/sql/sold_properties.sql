SELECT id, parcelid, count(*) AS num_sales, max(transactiondate) AS last_sold
FROM properties_2017 JOIN predictions_2017 USING (parcelid)
GROUP BY id, parcelid
