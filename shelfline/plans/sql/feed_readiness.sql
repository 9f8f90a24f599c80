SELECT category_id, count(source_currency) AS products, count(*) AS records,
       count(source_currency) FILTER (name = '') AS no_name,
       count(source_currency) FILTER (image_1 = '') AS no_picture,
       count(source_currency) FILTER (meta_description = '') AS no_description,
       count(source_currency) FILTER (unreadable) AS unreadable_price,
       count(source_currency) FILTER (source_currency = 'other') AS unconverted_price,
       count(source_currency) FILTER (stock = '0') AS sold_out
FROM (${export_feed}) feed
LEFT JOIN (${reprice_products}) prices ON prices.product_id = if(kind = 'parent', feed.product_id, NULL)
GROUP BY category_id
