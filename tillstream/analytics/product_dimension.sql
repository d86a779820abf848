WITH sales AS (
    SELECT *, translate(stock_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product_code
    FROM landed_lines
    WHERE quantity > 0 AND unit_price > 0 AND isfinite(unit_price) AND stock_code IS NOT NULL
),
counted AS (
    SELECT *, count(description) OVER (PARTITION BY product_code, description) AS uses FROM sales
)
SELECT product_code,
       first(description ORDER BY uses DESC, description) AS title,
       count(DISTINCT description) AS title_variants,
       list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price,
       count(*) AS sale_lines,
       sum(quantity)::BIGINT AS units
FROM counted
GROUP BY product_code
