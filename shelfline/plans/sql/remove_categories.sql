WITH gone_category AS (SELECT id FROM category WHERE id IN (SELECT category_id FROM category_removal)),
     gone_page AS (SELECT id FROM product_page WHERE category_id IN (FROM gone_category)),
     gone_product AS (SELECT id FROM product WHERE page_id IN (FROM gone_page))
SELECT 'category' AS table_name, id, NULL::BIGINT AS parent_id FROM category
WHERE id NOT IN (FROM gone_category)
UNION ALL SELECT 'product_page', id, category_id FROM product_page WHERE id NOT IN (FROM gone_page)
UNION ALL SELECT 'product', id, page_id FROM product WHERE id NOT IN (FROM gone_product)
UNION ALL SELECT 'product_size', id, product_id FROM product_size
WHERE product_id NOT IN (FROM gone_product)
