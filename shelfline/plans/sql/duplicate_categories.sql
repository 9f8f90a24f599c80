WITH duplicates AS (
    SELECT id, url, min(id) OVER (PARTITION BY url) AS original_id FROM category QUALIFY id <> original_id
)
SELECT d.id AS category_id, original_id, d.url, count(own.id) AS page_count,
       count(shared.id) AS shared_pages
FROM duplicates d
LEFT JOIN product_page own ON own.category_id = d.id
LEFT JOIN product_page shared ON shared.category_id = original_id AND shared.url = own.url
GROUP BY ALL
