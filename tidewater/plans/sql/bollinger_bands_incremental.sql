-- Standard bands over the whole table, keeping closes at or after 2025-07-01 00:00 UTC.
WITH clean AS (
    SELECT stock_id, "timestamp", close_price
    FROM stock_prices
    WHERE close_price IS NOT NULL AND "timestamp" IS NOT NULL
), framed AS (
    SELECT stock_id, "timestamp", close_price,
        row_number() OVER (PARTITION BY stock_id ORDER BY "timestamp", close_price) - 1 AS pos,
        avg(close_price) OVER (PARTITION BY stock_id ORDER BY "timestamp", close_price
                               ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma,
        stddev_pop(close_price) OVER (PARTITION BY stock_id ORDER BY "timestamp", close_price
                                      ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS md,
        avg(close_price) OVER (PARTITION BY stock_id ORDER BY "timestamp", close_price
                               ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS prior_mean
    FROM clean
)
SELECT stock_id, "timestamp", close_price, ma,
    CASE WHEN pos = 0 THEN -1.0 ELSE prior_mean END AS mb,
    ma + 2 * md AS up,
    ma - 2 * md AS dn
FROM framed
WHERE "timestamp" >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
