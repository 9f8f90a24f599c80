WITH counts AS (
    SELECT product_id, count(*) AS variants, count(*) FILTER (stock = '1') AS available_variants
    FROM (${feed_variant_rows}) GROUP BY product_id
)
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY record_no) AS product_no,
       name, slug, coalesce(price, '') AS price, stock, description, variants, available_variants
FROM (${export_feed}) JOIN counts USING (product_id)
WHERE kind = 'parent'
