WITH wanted AS (
    SELECT 'category' AS stage, url FROM category WHERE NOT is_done OR updated_at IS NULL
    UNION ALL SELECT 'listing', url FROM (${listing_page_queue})
    UNION ALL SELECT 'product', url FROM (${product_task_queue})
)
SELECT stage, wanted.url, if(d.url IS NULL, 'never_fetched', 'no_html') AS reason, count(*) AS tasks
FROM wanted LEFT JOIN (${latest_snapshots}) d ON d.url = wanted.url AND d.state = 'initial'
WHERE coalesce(d.html, '') = ''
GROUP BY ALL
