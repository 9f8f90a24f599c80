WITH levels AS (
    SELECT *, unnest(range(if(title = '', 0, len(string_split(title, ','))) + 1)) AS depth
    FROM (${category_overview})
), nodes AS (
    SELECT *, coalesce(array_to_string(string_split(title, ',')[1:depth], ','), '') AS path FROM levels
), urls AS (
    SELECT depth, path, count(DISTINCT g.url) AS page_urls
    FROM nodes LEFT JOIN product_page g ON g.category_id = nodes.id GROUP BY ALL
)
SELECT depth::INTEGER AS depth, path, count(*) AS categories, sum(done)::BIGINT AS done,
       sum(total)::BIGINT AS total, page_urls
FROM nodes JOIN urls USING (depth, path) GROUP BY ALL
