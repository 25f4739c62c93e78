-- The rows of "ratios" with p_value, the upper tail of F(d1, df) at f. That is an incomplete beta
-- function, taken from its continued fraction on the side where the fraction converges.
WITH sides AS (
    SELECT *, df / (df + d1 * f) > (df + 2) / (df + d1 + 4) AS flipped,
           if(flipped, d1 * f, df) / (df + d1 * f) AS x,
           if(flipped, d1, df) / 2 AS p, if(flipped, df, d1) / 2 AS q
    FROM ratios
), tails AS (
    SELECT *, list_reduce(
               list_transform(range(2000, 0, -1), lambda k: x / ((p + k - 1) * (p + k)) * if(
                   k % 2 = 0, k // 2 * (q - k // 2), -(p + k // 2) * (p + q + k // 2))),
               lambda below, term: 1 + term / below, 1::DOUBLE) AS fraction,
           if(x = 0, 0, exp(p * ln(x) + q * ln(1 - x) + lgamma(p + q) - lgamma(p) - lgamma(q))
                            / (p * fraction)) AS tail
    FROM sides
)
SELECT * EXCLUDE (flipped, x, p, q, fraction, tail), if(flipped, 1 - tail, tail) AS p_value
FROM tails
