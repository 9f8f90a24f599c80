WITH blocks AS (
    SELECT 'parent' AS kind, 0 AS variant_no, * FROM (${feed_parent_rows})
    UNION ALL BY NAME SELECT 'variant' AS kind, * FROM (${feed_variant_rows})
    UNION ALL BY NAME
    SELECT 'separator' AS kind, product_id, left(coalesce(COLUMNS(* EXCLUDE (product_id)), ''), 0)
    FROM (${feed_parent_rows})
)
SELECT category_id, record_no, 'frame' AS kind, NULL::BIGINT AS product_id,
       * EXCLUDE (category_id, record_no)
FROM (${feed_frame_rows})
UNION ALL BY NAME
SELECT c.id AS category_id,
       3 + row_number() OVER (PARTITION BY c.id ORDER BY product_id, variant_no NULLS LAST) AS record_no,
       blocks.* EXCLUDE (variant_no)
FROM blocks
JOIN product p ON p.id = product_id
JOIN product_page g ON g.id = p.page_id
JOIN category c ON c.id = g.category_id
