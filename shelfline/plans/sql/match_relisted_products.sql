WITH listings AS (
    SELECT url, lower(manufacturer) AS maker, colors,
           list_distinct(list_filter(string_split(lower(name), ' '), lambda word: word <> '')) AS words
    FROM product QUALIFY id = min(id) OVER (PARTITION BY url)
), pairs AS (
    SELECT a.url AS url_a, b.url AS url_b, len(list_intersect(a.words, b.words)) AS in_both,
           len(a.words) + len(b.words) - in_both AS in_either
    FROM listings a JOIN listings b ON a.maker = b.maker AND a.colors = b.colors AND a.url < b.url
    WHERE a.maker <> ''
)
SELECT url_a, url_b, in_both / in_either AS similarity
FROM pairs WHERE in_both > 0 AND 5 * in_both >= 4 * in_either
