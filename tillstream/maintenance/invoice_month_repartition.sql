SELECT CASE WHEN invoice_date BETWEEN 0 AND 4102444799999
            THEN strftime(DATE '1970-01-01' + (invoice_date // 86400000)::INT, '%Y-%m')
            ELSE 'unknown' END AS invoice_month,
       count(*) AS row_count,
       count(DISTINCT hour_folder) AS source_folders,
       min(invoice_date) AS min_invoice_date,
       max(invoice_date) AS max_invoice_date
FROM landed_lines
GROUP BY ALL
