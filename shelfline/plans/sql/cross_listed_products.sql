WITH size_sets AS (
    SELECT product_id, list({value: value, available: available} ORDER BY value) AS size_set
    FROM product_size GROUP BY product_id
)
SELECT p.url, count(DISTINCT category_id) AS categories, count(*) AS copies,
       count(DISTINCT price_cleaned) AS price_versions,
       count(DISTINCT coalesce(size_set, [])) AS size_versions,
       last(p.id ORDER BY coalesce(p.updated_at, p.created_at), p.id) AS newest_product_id
FROM product p JOIN product_page g ON g.id = p.page_id LEFT JOIN size_sets ON product_id = p.id
GROUP BY p.url HAVING categories > 1
