WITH visits AS (
    SELECT DISTINCT scrape_id, page_id, scraped_at,
           list_transform(coalesce(all_size, []), lambda label: coalesce(label, '')) AS shown,
           list_transform(coalesce(disabled_size, []), lambda label: coalesce(label, '')) AS disabled
    FROM browser_scrape
), pairs AS (
    SELECT *, lag(scraped_at) OVER w AS previous_at, lag(shown) OVER w AS was_shown,
           lag(disabled) OVER w AS was_disabled
    FROM visits WINDOW w AS (PARTITION BY page_id ORDER BY scraped_at, scrape_id)
)
SELECT scrape_id, page_id, value,
       CASE WHEN value NOT IN was_shown THEN 'appeared'
            WHEN value NOT IN shown THEN 'vanished'
            WHEN value IN disabled AND value NOT IN was_disabled THEN 'sold_out'
            WHEN value IN was_disabled AND value NOT IN disabled THEN 'restocked' END AS change_type,
       scraped_at, previous_at
FROM (SELECT *, unnest(list_distinct(shown || was_shown)) AS value FROM pairs WHERE previous_at IS NOT NULL)
WHERE change_type IS NOT NULL
