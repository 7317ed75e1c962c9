-- Trailing mean of the last min(i + 1, 20) closes.
SELECT stock_id, "timestamp", close_price,
    avg(close_price) OVER (PARTITION BY stock_id ORDER BY "timestamp", close_price
                           ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS ma
FROM stock_prices
WHERE close_price IS NOT NULL AND "timestamp" IS NOT NULL
