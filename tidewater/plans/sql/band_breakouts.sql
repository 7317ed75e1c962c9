-- Closes outside their standard bands (n = 20).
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
), banded AS (
    SELECT stock_id, "timestamp", close_price, ma, ma + 2 * md AS up, ma - 2 * md AS dn FROM framed
)
SELECT stock_id, "timestamp", close_price, ma, up, dn,
    CASE WHEN close_price > up THEN 'above' ELSE 'below' END AS direction
FROM banded
WHERE (close_price > up OR close_price < dn) AND up > dn
