SELECT g.category_id, count(*) FILTER (p.is_done) AS done, count(*) AS total,
       round(done::DOUBLE / total * 100)::INTEGER AS progress
FROM product_page g LEFT JOIN product p ON p.page_id = g.id
GROUP BY g.category_id
