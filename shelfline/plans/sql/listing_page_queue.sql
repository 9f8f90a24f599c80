SELECT id AS category_id, page_no::INTEGER AS page_no, if(last_page = 1, url, url || page_no) AS url,
       row_number() OVER (ORDER BY priority DESC, id, page_no) AS queue_position
FROM (
    SELECT *, unnest(generate_series(1, last_page)) AS page_no FROM category
    WHERE NOT is_done OR updated_at IS NULL
)
