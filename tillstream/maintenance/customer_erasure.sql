WITH closed AS (
    SELECT msg_key
    FROM topic_messages
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY sent_at DESC, partition_no DESC, offset_no DESC) = 1
        AND msg_value IS NULL
)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       hour_folder, file_name
FROM landed_lines ANTI JOIN closed ON encode(customer_id) = msg_key
