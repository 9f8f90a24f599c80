WITH scrapes AS (
    SELECT DISTINCT scrape_id, scraped_at, page_id, left(url, 2044) AS cut_url,
           1 + (scraped_at >= '2024-03-27 00:00:00+00')::INTEGER + (scraped_at >= '2024-03-28 00:00:00+00')::INTEGER AS commit_no,
           list_transform(
               [split_part(url, '/', -1), back_picture, colors, description_html, description_text, front_picture,
                manufacturer, name, replace(replace(price, ' ', ''), ',', '.')],
               lambda text, n: left(coalesce(text, ''), if(n IN (4, 5), 5000, 2044))) AS content,
           list_transform(coalesce(all_size, []), lambda label: coalesce(label, '')) AS shown,
           list_transform(coalesce(disabled_size, []), lambda label: coalesce(label, '')) AS disabled,
           len(list_filter(coalesce(all_size, []), lambda label: length(label) > 2044)) = 0 AS is_sound
    FROM browser_scrape WHERE page_id IN (SELECT id FROM product_page)
), versions AS (
    SELECT commit_no, s.page_id, cut_url, last(content ORDER BY scraped_at, scrape_id) AS content, true AS is_done,
           if(p.id IS NULL AND sum(count(*)) OVER (PARTITION BY s.page_id, cut_url ORDER BY commit_no) = 1,
              NULL, max(scraped_at)) AS updated_at
    FROM scrapes s LEFT JOIN product p ON p.page_id = s.page_id AND p.url = cut_url
    GROUP BY commit_no, s.page_id, cut_url, p.id
    UNION ALL
    SELECT 0, page_id, url,
           [name_url, back_picture, colors, description_html, description_text, front_picture, manufacturer, name, price_cleaned],
           is_done, updated_at
    FROM product
), product_changes AS (
    SELECT commit_no, page_id, cut_url, content || [is_done::TEXT, updated_at::TEXT] AS fresh,
           lag(fresh) OVER (PARTITION BY page_id, cut_url ORDER BY commit_no) AS earlier
    FROM versions
), reports AS (
    SELECT commit_no, page_id, cut_url, value, last(value NOT IN disabled ORDER BY scraped_at, scrape_id) AS available
    FROM scrapes, unnest(shown) AS labels(value) WHERE is_sound GROUP BY ALL
    UNION ALL
    SELECT 0, page_id, url, value, available FROM product_size JOIN product p ON p.id = product_id
), size_changes AS (
    SELECT *, lag(available) OVER (PARTITION BY page_id, cut_url, value ORDER BY commit_no) AS earlier FROM reports
)
SELECT commit_no, 'product' AS table_name, page_id, cut_url AS url, '' AS value, if(earlier IS NULL, 'insert', 'update') AS operation,
       if(earlier IS NULL, '', array_to_string(list_filter(
           ['name_url', 'back_picture', 'colors', 'description_html', 'description_text', 'front_picture', 'manufacturer',
            'name', 'price_cleaned', 'is_done', 'updated_at'],
           lambda heading, n: fresh[n] IS DISTINCT FROM earlier[n]), ',')) AS changed_columns
FROM product_changes WHERE commit_no > 0 AND fresh IS DISTINCT FROM earlier
UNION ALL
SELECT commit_no, 'product_size', page_id, cut_url, value, if(earlier IS NULL, 'insert', 'update'), if(earlier IS NULL, '', 'available')
FROM size_changes WHERE commit_no > 0 AND available IS DISTINCT FROM earlier
UNION ALL
SELECT min(commit_no), 'product_page', id, url, '', 'update', 'is_done'
FROM product_page JOIN scrapes ON page_id = id WHERE is_sound AND NOT is_done GROUP BY id, url
