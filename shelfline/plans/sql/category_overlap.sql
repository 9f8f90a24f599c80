WITH holdings AS (
    SELECT category_id, p.url, count(*) OVER (PARTITION BY category_id) AS urls
    FROM product p JOIN product_page g ON g.id = p.page_id GROUP BY category_id, p.url
)
SELECT a.category_id AS category_a, b.category_id AS category_b, a.urls AS urls_a, b.urls AS urls_b,
       count(*) AS shared_urls, count(*) / (a.urls + b.urls - count(*)) AS jaccard
FROM holdings a JOIN holdings b ON a.url = b.url AND a.category_id < b.category_id
GROUP BY a.category_id, b.category_id, a.urls, b.urls
