WITH looks AS (
    SELECT s.*, scraped_at, scrape_id,
           s.value IN list_transform(coalesce(all_size, []), lambda label: coalesce(label, '')) AS is_shown
    FROM product_size s
    JOIN product p ON p.id = s.product_id
    JOIN browser_scrape b ON b.page_id = p.page_id AND left(b.url, 2044) = p.url
)
SELECT id AS size_id, product_id, value, available, max(scraped_at) FILTER (is_shown) AS last_shown_at
FROM looks GROUP BY ALL
HAVING NOT last(is_shown ORDER BY scraped_at, scrape_id)
