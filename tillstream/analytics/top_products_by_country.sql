WITH sold AS (
    SELECT strftime(DATE '1970-01-01' + (invoice_date // 86400000)::INT, '%Y-%m') AS invoice_month,
           country, stock_code, sum(quantity)::BIGINT AS units
    FROM landed_lines
    WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price) AND invoice_date BETWEEN 0 AND 4102444799999
      AND stock_code IS NOT NULL
    GROUP BY ALL
)
SELECT invoice_month,
       country,
       (row_number() OVER (PARTITION BY invoice_month, country ORDER BY units DESC, stock_code))::INT AS product_rank,
       stock_code,
       units,
       units / sum(units) OVER (PARTITION BY invoice_month, country) AS unit_share
FROM sold
QUALIFY product_rank <= 10
