WITH fetches AS (
    SELECT url, max(fetched_at) AS fetched_at FROM html_snapshot
    WHERE state = 'initial' AND html <> '' GROUP BY url
)
SELECT c.id AS category_id, count(g.id) AS page_count, count(fetched_at) AS fetched_pages,
       min(fetched_at) AS oldest_fetch, max(fetched_at) AS newest_fetch,
       avg(epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(fetched_at)) / 3.6e9 AS mean_age_hours
FROM category c
LEFT JOIN product_page g ON g.category_id = c.id
LEFT JOIN fetches ON fetches.url = g.url
GROUP BY c.id
