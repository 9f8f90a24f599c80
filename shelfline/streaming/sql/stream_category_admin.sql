WITH surviving AS (
    SELECT * FROM (${register_categories}) c
    WHERE NOT EXISTS (
        FROM category_removal r
        WHERE r.category_id = c.id
          AND (r.requested_at >= c.created_at OR r.category_id IN (SELECT id FROM category))
    )
)
SELECT c.id, c.url, c.created_at, count(DISTINCT g.id) AS page_count,
       count(DISTINCT p.id) AS product_count, count(s.id) AS size_count
FROM surviving c
LEFT JOIN product_page g ON g.category_id = c.id
LEFT JOIN product p ON p.page_id = g.id
LEFT JOIN product_size s ON s.product_id = p.id
GROUP BY ALL
