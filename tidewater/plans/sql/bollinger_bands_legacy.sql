-- Legacy bands, n = 20: frame of i + 1 rows while i <= 20, folded deviation.
WITH clean AS (
    SELECT stock_id, "timestamp", close_price
    FROM stock_prices
    WHERE close_price IS NOT NULL AND "timestamp" IS NOT NULL
), trails AS (
    SELECT stock_id, "timestamp", close_price,
        row_number() OVER (PARTITION BY stock_id ORDER BY "timestamp", close_price) - 1 AS pos,
        list(close_price) OVER (PARTITION BY stock_id ORDER BY "timestamp", close_price
                                ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS trail,
        avg(close_price) OVER (PARTITION BY stock_id ORDER BY "timestamp", close_price
                               ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS prior_mean
    FROM clean
), framed AS (
    SELECT *, CASE WHEN pos <= 20 THEN trail ELSE trail[2:] END AS frame FROM trails
), averaged AS (
    SELECT *, list_reduce(list_prepend(0.0::DOUBLE, frame), lambda a, x: a + x) / len(frame) AS ma FROM framed
), folded AS (
    SELECT *,
        CASE WHEN pos = 0 THEN 0.0
             ELSE sqrt(list_reduce(frame, lambda acc, p: (acc - ma) * (acc - ma) + (p - ma) * (p - ma)) / len(frame))
        END AS md
    FROM averaged
)
SELECT stock_id, "timestamp", close_price, ma,
    CASE WHEN pos = 0 THEN -1.0 ELSE prior_mean END AS mb,
    ma + 2 * md AS up,
    ma - 2 * md AS dn
FROM folded
