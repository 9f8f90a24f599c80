WITH steps AS (
    SELECT category_id, created_at AS happened_at, 1 AS gain FROM product_page
    UNION ALL
    SELECT g.category_id, min(p.created_at), -1
    FROM product_page g JOIN product p ON p.page_id = g.id AND p.is_done
    GROUP BY g.id, g.category_id
), daily AS (
    SELECT category_id, make_timestamp(epoch_us(happened_at))::DATE AS work_day,
           count(*) FILTER (gain = 1) AS discovered, count(*) FILTER (gain = -1) AS scraped
    FROM steps GROUP BY ALL
)
SELECT *, (sum(discovered - scraped) OVER (PARTITION BY category_id ORDER BY work_day))::BIGINT AS backlog
FROM daily
