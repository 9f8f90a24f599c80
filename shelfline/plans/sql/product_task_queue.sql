SELECT g.id AS page_id, g.category_id, g.url FROM product_page g
WHERE NOT g.is_done
  AND NOT EXISTS (FROM product p WHERE p.is_done AND p.page_id = g.id AND p.url = g.url)
