WITH sightings AS (
    SELECT DISTINCT url, scraped_at, scrape_id, replace(replace(price, ' ', ''), ',', '.') AS price_cleaned
    FROM browser_scrape WHERE price_cleaned <> ''
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at, scrape_id) AS place,
           row_number() OVER (PARTITION BY url, price_cleaned ORDER BY scraped_at, scrape_id) AS turn
    FROM sightings
), runs AS (
    SELECT url, price_cleaned, min(place) AS first_place, min(scraped_at) AS valid_from, count(*) AS scrapes
    FROM placed GROUP BY url, price_cleaned, place - turn
)
SELECT url, (row_number() OVER w)::INTEGER AS version_no, price_cleaned, valid_from,
       lead(valid_from) OVER w AS valid_to, scrapes
FROM runs WINDOW w AS (PARTITION BY url ORDER BY first_place)
