WITH customers AS (
    SELECT customer_id,
           (DATE '2023-01-01' - max(DATE '1970-01-01' + (invoice_date // 86400000)::INT))::INT AS recency_days,
           count(DISTINCT invoice_no) AS frequency,
           sum(quantity * unit_price) AS monetary
    FROM landed_lines
    WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price) AND customer_id IS NOT NULL
      AND invoice_date >= 0 AND invoice_date < epoch_ms(TIMESTAMP '2023-01-01')
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY round(monetary, 4)) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
