SELECT * REPLACE (is_done OR id IN (SELECT page_id FROM browser_scrape) AS is_done) FROM product_page
