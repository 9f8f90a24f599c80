WITH lone AS (
    SELECT * FROM (SELECT DISTINCT * FROM category_rekey)
    QUALIFY count(*) OVER (PARTITION BY old_id) = 1 AND count(*) OVER (PARTITION BY new_id) = 1
), accepted AS (
    SELECT * FROM lone
    WHERE old_id IN (SELECT id FROM category) AND new_id NOT IN (SELECT id FROM category)
)
SELECT 'category' AS table_name, id AS row_id, coalesce(new_id, id) AS category_id
FROM category LEFT JOIN accepted ON old_id = id
UNION ALL
SELECT 'product_page', id, coalesce(new_id, category_id)
FROM product_page LEFT JOIN accepted ON old_id = category_id
