WITH b AS (SELECT symbol, CAST(Date AS DATE) AS day, max(Close) FILTER (WHERE isfinite(Close) AND Close > 0) AS bar
  FROM bars WHERE symbol IS NOT NULL AND Date IS NOT NULL GROUP BY ALL),
t AS (SELECT symbol, CAST(ts AS DATE) AS day, arg_max(price, (ts, tick_id)) AS tick
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL),
r AS (SELECT symbol, min(day) AS first, max(day) AS last FROM b GROUP BY symbol),
n AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT day FROM b)),
f AS (SELECT symbol, day, n, last_value(coalesce(bar, tick) IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY day) AS price
  FROM r JOIN n ON day BETWEEN first AND last LEFT JOIN b USING (symbol, day) LEFT JOIN t USING (symbol, day)),
c AS (SELECT a.symbol, a.day, a.price / p.price - 1 AS ret FROM f a JOIN f p ON p.symbol = a.symbol AND p.n = a.n - 1 AND p.price IS NOT NULL),
v AS (SELECT symbol, fetched_at, fetch_id, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.enterpriseValue') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(payload, '$.enterpriseValue') AS BIGINT) END AS value FROM profile_payloads),
w AS (SELECT c.symbol, c.day, any_value(c.ret) AS ret, arg_max(v.value, (fetched_at, fetch_id))::DOUBLE AS weight
  FROM c JOIN v ON v.symbol = c.symbol AND v.value > 0 AND v.fetched_at < c.day::TIMESTAMPTZ GROUP BY ALL),
i AS (SELECT day, count(*) AS companies, sum(weight * ret) / sum(weight) AS ret FROM w GROUP BY day)
SELECT day, coalesce(companies, 0) AS companies, ret, 100 * product(1 + coalesce(ret, 0)) OVER (ORDER BY day) AS level FROM n LEFT JOIN i USING (day)
