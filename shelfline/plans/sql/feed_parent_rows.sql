WITH variant_rows AS (${feed_variant_rows}), totals AS (
    SELECT product_id, (count(*) FILTER (stock = '1' OR size = ''))::VARCHAR AS in_stock,
           string_agg(size, ',' ORDER BY size) AS size_list
    FROM variant_rows GROUP BY product_id
)
SELECT * EXCLUDE (variant_no, in_stock, size_list) REPLACE (
    '' AS sku_name, 'Мужской' AS gender,
    in_stock AS orderable, in_stock AS stock, in_stock AS stock_europe,
    replace('<{' || color || '}>', '<{}>', '') AS color,
    replace('<{' || size_list || '}>', '<{}>', '') AS size
)
FROM variant_rows JOIN totals USING (product_id)
WHERE variant_no = 1
