WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', DATE '1970-01-01' + (invoice_date // 86400000)::INT) AS month
    FROM landed_lines
    WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price) AND invoice_date BETWEEN 0 AND 4102444799999
      AND customer_id IS NOT NULL
),
counted AS (
    SELECT strftime(cohort, '%Y-%m') AS cohort_month,
           date_diff('month', cohort, month)::INT AS months_since,
           count(*) AS active_customers
    FROM (SELECT month, min(month) OVER (PARTITION BY customer_id) AS cohort FROM active)
    GROUP BY ALL
)
SELECT later.*,
       opening.active_customers AS cohort_size,
       later.active_customers / opening.active_customers AS retention
FROM counted later
JOIN counted opening ON opening.cohort_month = later.cohort_month AND opening.months_since = 0
