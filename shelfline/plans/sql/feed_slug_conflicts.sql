SELECT replace(name_url, '"', '''') AS slug, count(*) AS products, count(DISTINCT p.url) AS urls,
       count(DISTINCT category_id) AS categories, min(p.url) AS first_url
FROM product p JOIN product_page g ON g.id = p.page_id
GROUP BY slug HAVING urls > 1
