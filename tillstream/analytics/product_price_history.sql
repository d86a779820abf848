WITH charged AS (
    SELECT stock_code, DATE '1970-01-01' + (invoice_date // 86400000)::INT AS day, unit_price, count(*) AS lines
    FROM landed_lines
    WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price) AND invoice_date BETWEEN 0 AND 4102444799999
      AND stock_code IS NOT NULL
    GROUP BY ALL
),
daily AS (
    FROM charged QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY lines DESC, unit_price DESC) = 1
),
runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY stock_code ORDER BY day)
           - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY day) AS run
    FROM daily
)
SELECT stock_code,
       min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY stock_code ORDER BY min(day)) AS valid_to,
       unit_price,
       count(*) AS selling_days
FROM runs
GROUP BY stock_code, unit_price, run
