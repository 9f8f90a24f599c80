SELECT g.category_id, s.value, count(*) AS offered, count(*) FILTER (s.available) AS in_stock,
       in_stock / offered AS in_stock_share,
       (row_number() OVER (PARTITION BY g.category_id ORDER BY count(*) DESC, s.value))::INTEGER AS size_rank
FROM product_size s JOIN product p ON p.id = s.product_id JOIN product_page g ON g.id = p.page_id
GROUP BY g.category_id, s.value
