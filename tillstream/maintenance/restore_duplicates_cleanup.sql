SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       hour_folder, file_name
FROM landed_lines
QUALIFY rank() OVER (
    PARTITION BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
    ORDER BY hour_folder, file_name
) = 1
