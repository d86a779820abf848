WITH lines AS (
    SELECT *, CASE WHEN unit_price > 0 AND isfinite(unit_price) THEN abs(quantity::BIGINT) * unit_price END AS amount
    FROM landed_lines
    WHERE invoice_no IS NOT NULL
)
SELECT invoice_no,
       count(*) AS line_count,
       count(DISTINCT stock_code) AS products,
       coalesce(sum(amount) FILTER (quantity > 0), 0) AS sales_amount,
       coalesce(sum(amount) FILTER (quantity < 0), 0) AS returns_amount,
       min(invoice_date) AS first_invoice_date,
       min(customer_id) AS customer_id,
       min(country) AS country,
       count(DISTINCT customer_id) > 1 OR count(DISTINCT country) > 1 AS conflicting
FROM lines
GROUP BY invoice_no
