WITH days AS (
    SELECT lo + place::INT AS transactiondate,
           if(lo = hi, 5, least(10 * place // (hi - lo), 9)) AS bin
    FROM (SELECT *, unnest(range(hi - lo + 1)) AS place
          FROM (SELECT min(transactiondate) AS lo, max(transactiondate) AS hi
                FROM predictions_2017))
)
SELECT bin::INT AS bin, min(days.transactiondate) AS first_day,
       max(days.transactiondate) AS last_day, count(sale.transactiondate) AS num_rows
FROM range(10) bins(bin)
LEFT JOIN days USING (bin)
LEFT JOIN predictions_2017 sale ON sale.transactiondate = days.transactiondate
WHERE EXISTS (FROM days)
GROUP BY bin
