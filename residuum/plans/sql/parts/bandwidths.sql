-- The size, range and bandwidth of each curve of "samples" that has any spread.
SELECT curve, count(*) AS n, min(logerror) AS lo, max(logerror) AS hi,
       stddev_samp(logerror) * count(*) ** -0.2 AS h
FROM samples GROUP BY curve HAVING lo < hi
