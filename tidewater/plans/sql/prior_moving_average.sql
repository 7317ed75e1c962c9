-- Mean of the up to 20 closes before each row; -1.0 on the first row.
SELECT stock_id, "timestamp", close_price,
    coalesce(avg(close_price) OVER (PARTITION BY stock_id ORDER BY "timestamp", close_price
                                    ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), -1.0) AS mb
FROM stock_prices
WHERE close_price IS NOT NULL AND "timestamp" IS NOT NULL
