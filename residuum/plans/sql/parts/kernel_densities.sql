-- Each curve of "samples" (curve, logerror) at the points of "grid" (curve, n, h, point, x).
SELECT curve, n, point, x, avg(exp(-0.5 * ((x - logerror) / h) ** 2)) / (h * sqrt(2 * pi()))
           AS density
FROM grid JOIN samples USING (curve)
GROUP BY curve, n, h, point, x
