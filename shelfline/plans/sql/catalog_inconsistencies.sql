SELECT 'done_category_unprofiled' AS issue, id AS row_id FROM category
WHERE is_done AND updated_at IS NULL
UNION ALL
SELECT 'done_category_with_pending_pages', id FROM category
WHERE is_done AND id IN (SELECT category_id FROM product_page WHERE NOT is_done)
UNION ALL
SELECT 'done_page_without_product', id FROM product_page
WHERE is_done AND id NOT IN (SELECT page_id FROM product WHERE is_done)
UNION ALL
SELECT 'pending_page_with_product', id FROM product_page
WHERE NOT is_done AND id IN (SELECT page_id FROM product WHERE is_done)
UNION ALL
SELECT 'page_with_several_products', id FROM product_page
WHERE id IN (SELECT page_id FROM product GROUP BY page_id HAVING count(*) > 1)
UNION ALL
SELECT 'product_url_differs', p.id FROM product p JOIN product_page g ON g.id = p.page_id
WHERE p.url <> g.url
