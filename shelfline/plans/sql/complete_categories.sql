SELECT c.id, c.is_done OR coalesce(bool_or(g.is_done), false) AS done_any,
       c.is_done OR coalesce(bool_and(g.is_done), false) AS done_all
FROM category c LEFT JOIN product_page g ON g.category_id = c.id
GROUP BY c.id, c.is_done
