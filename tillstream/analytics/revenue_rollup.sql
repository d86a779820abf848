WITH lines AS (
    SELECT *,
           strftime(DATE '1970-01-01' + (invoice_date // 86400000)::INT, '%Y-%m') AS invoice_month,
           abs(quantity::BIGINT) * unit_price AS amount
    FROM landed_lines
    WHERE quantity != 0 AND unit_price > 0 AND isfinite(unit_price) AND invoice_date BETWEEN 0 AND 4102444799999
)
SELECT CASE WHEN grouping(invoice_month) = 1 THEN 'total'
            WHEN grouping(country) = 1 THEN 'month'
            ELSE 'country' END AS grain,
       invoice_month,
       country,
       coalesce(sum(amount) FILTER (quantity > 0), 0) AS sales_amount,
       coalesce(sum(amount) FILTER (quantity < 0), 0) AS returns_amount,
       count(DISTINCT invoice_no) FILTER (quantity > 0) AS invoices,
       count(DISTINCT customer_id) FILTER (quantity > 0) AS customers
FROM lines
GROUP BY ROLLUP (invoice_month, country)
