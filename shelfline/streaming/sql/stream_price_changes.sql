SELECT scrape_id, url, scraped_at AS changed_at,
       lag(new_price) OVER (PARTITION BY url ORDER BY scraped_at, scrape_id) AS old_price, new_price
FROM (
    SELECT DISTINCT url, scraped_at, scrape_id, replace(replace(price, ' ', ''), ',', '.') AS new_price
    FROM browser_scrape WHERE new_price <> ''
)
QUALIFY old_price <> new_price
