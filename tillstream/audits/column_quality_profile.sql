WITH cells (hour_folder, field_name, content, suspect) AS (
    SELECT hour_folder, 'invoice_no', invoice_no,
           length(invoice_no) > 255 OR regexp_matches(invoice_no, '[\x00-\x1f\x{fffd}]') FROM landed_lines
    UNION ALL
    SELECT hour_folder, 'stock_code', stock_code,
           length(stock_code) > 255 OR regexp_matches(stock_code, '[\x00-\x1f\x{fffd}]') FROM landed_lines
    UNION ALL
    SELECT hour_folder, 'description', description,
           length(description) > 255 OR regexp_matches(description, '[\x00-\x1f\x{fffd}]') FROM landed_lines
    UNION ALL
    SELECT hour_folder, 'quantity', quantity::VARCHAR,
           quantity = 0 FROM landed_lines
    UNION ALL
    SELECT hour_folder, 'invoice_date', invoice_date::VARCHAR,
           invoice_date NOT BETWEEN 0 AND 4102444799999 FROM landed_lines
    UNION ALL
    SELECT hour_folder, 'unit_price', if(unit_price = 0, 0, if(isnan(unit_price), 'nan', unit_price))::VARCHAR,
           NOT (unit_price > 0 AND isfinite(unit_price)) FROM landed_lines
    UNION ALL
    SELECT hour_folder, 'customer_id', customer_id,
           length(customer_id) > 255 OR regexp_matches(customer_id, '[\x00-\x1f\x{fffd}]') FROM landed_lines
    UNION ALL
    SELECT hour_folder, 'country', country,
           length(country) > 255 OR regexp_matches(country, '[\x00-\x1f\x{fffd}]') FROM landed_lines
)
SELECT left(hour_folder, 7) AS load_month,
       field_name,
       count(*) AS row_count,
       count(*) - count(content) AS null_count,
       count(DISTINCT content) AS distinct_count,
       count(*) FILTER (suspect) AS suspect_count
FROM cells
GROUP BY ALL
