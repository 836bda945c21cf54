-- Adds `priced` to the rows of `unpriced`: `qty` at `cents` per `units`, with halves rounded to even.
-- Whole pairs of cents are split off first, so that only a small remainder is divided as a float.
SELECT *, CAST(CAST(2 * pairs + CAST(round_even(rest / units, 0) AS INT) AS DECIMAL(36, 0)) * 0.01 AS DECIMAL(18, 2)) AS priced
FROM (
    SELECT *,
           CAST(CAST(qty AS DECIMAL(38, 4)) * 10000 AS HUGEINT) * cents AS product,
           product // (2 * units) AS pairs,
           product - pairs * 2 * units AS rest
    FROM unpriced
)
