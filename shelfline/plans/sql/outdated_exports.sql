WITH asked AS (SELECT DISTINCT request_id, category_id, requested_at FROM export_request),
visits AS (
    SELECT category_id, page_id, scraped_at, scrape_id,
           replace(replace(coalesce(price, ''), ' ', ''), ',', '.') AS price
    FROM browser_scrape JOIN product_page g ON g.id = page_id
), standings AS (
    SELECT request_id, page_id, last(price ORDER BY scraped_at, scrape_id) AS price_now,
           last(price ORDER BY scraped_at, scrape_id) FILTER (scraped_at <= requested_at) AS price_then
    FROM asked JOIN visits USING (category_id) GROUP BY ALL
)
SELECT request_id, category_id, count(price_then) AS known_pages,
       count(*) FILTER (price_then <> price_now) AS repriced_pages,
       count(price_now) - count(price_then) AS new_pages
FROM asked LEFT JOIN standings USING (request_id) GROUP BY ALL
