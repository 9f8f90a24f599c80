SELECT * REPLACE (available AND id NOT IN (SELECT size_id FROM (${vanished_sizes})) AS available)
FROM product_size
