WITH a AS (SELECT symbol, count(*) AS n FROM profiles GROUP BY symbol), b AS (SELECT symbol, count(*) AS n FROM locations GROUP BY symbol),
j AS (SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb FROM a FULL OUTER JOIN b ON a.symbol IS NOT DISTINCT FROM b.symbol)
SELECT symbol, na AS count_a, nb AS count_b, abs(na - nb) AS diff FROM j
