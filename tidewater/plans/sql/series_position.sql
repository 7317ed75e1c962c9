-- Position of each clean close within its stock, in (timestamp, close_price) order.
SELECT stock_id, "timestamp", close_price,
    CAST(row_number() OVER (PARTITION BY stock_id ORDER BY "timestamp", close_price) - 1 AS INTEGER) AS position
FROM stock_prices
WHERE close_price IS NOT NULL AND "timestamp" IS NOT NULL
