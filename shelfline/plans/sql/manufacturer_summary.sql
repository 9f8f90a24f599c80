WITH newest AS (
    SELECT * FROM product
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY coalesce(updated_at, created_at) DESC, id DESC) = 1
), copies AS (
    SELECT lower(trim(newest.manufacturer, ' ')) AS manufacturer, parents.stock,
           TRY_CAST(if(source_currency = 'other', NULL, prices.price) AS BIGINT) AS price
    FROM newest
    JOIN (${reprice_products}) prices ON prices.product_id = id
    JOIN (${feed_parent_rows}) parents ON parents.product_id = id
)
SELECT manufacturer, count(*) AS products, count(*) FILTER (stock <> '0') AS in_stock,
       count(price) AS priced, min(price) AS min_price, median(price::DOUBLE) AS median_price,
       max(price) AS max_price
FROM copies GROUP BY manufacturer
