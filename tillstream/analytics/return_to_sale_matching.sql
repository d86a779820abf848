WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_no
    FROM landed_lines
    WHERE unit_price > 0 AND isfinite(unit_price) AND invoice_date BETWEEN 0 AND 4102444799999
      AND invoice_no IS NOT NULL AND customer_id IS NOT NULL AND stock_code IS NOT NULL
)
SELECT r.invoice_no, r.customer_id, r.stock_code, r.quantity, r.invoice_date,
       s.invoice_no AS sale_invoice_no,
       s.quantity AS sale_quantity,
       s.unit_price AS sale_price,
       ((r.invoice_date - s.invoice_date) // 86400000)::INT AS days_held
FROM (FROM lines WHERE quantity < 0) r
LEFT JOIN (FROM lines WHERE quantity > 0) s
       ON s.customer_id = r.customer_id AND s.stock_code = r.stock_code AND s.invoice_date <= r.invoice_date
QUALIFY row_number() OVER (
    PARTITION BY r.line_no ORDER BY s.invoice_date DESC, s.invoice_no DESC, s.quantity DESC, s.unit_price DESC
) = 1
