WITH variants AS (
    SELECT p.id AS product_id, (row_number() OVER (PARTITION BY p.id ORDER BY s.value))::INTEGER AS variant_no,
           replace(coalesce(s.value, ''), '"', '''') AS label, if(s.available, '1', '0') AS flag,
           replace(p.name, '"', '''') AS name, replace(p.name_url, '"', '''') AS slug,
           replace(p.colors, '"', '''') AS color, replace(p.back_picture, '"', '''') AS back_picture,
           replace(p.description_html, '"', '''') AS description,
           replace(p.description_text, '"', '''') AS meta_description,
           p.manufacturer, p.front_picture, prices.price
    FROM product p
    JOIN (${reprice_products}) prices ON prices.product_id = p.id
    LEFT JOIN product_size s ON s.product_id = p.id
)
SELECT product_id, variant_no, name, trim(label || ', ' || color, ', ') AS sku_name, '' AS sku_code,
       'RUB' AS currency, price, flag AS orderable, '0' AS compare_price, price AS purchase_price,
       flag AS stock, '' AS primary_sku, '0' AS stock_moscow, flag AS stock_europe,
       'Купить ' || name AS summary, description, '' AS badge, '1' AS status,
       'Одежда' AS product_type, replace(name, ' ', ', ') AS tags, '' AS taxable, name AS title,
       tags AS meta_keywords, meta_description, slug, '' AS video_url, '' AS extra_params,
       manufacturer, manufacturer AS brand, '' AS vehicle_models, '' AS weight, '' AS origin,
       '' AS gender, color, '' AS material, '' AS sole_material, '' AS level, '' AS max_user_weight,
       label AS size, if(variant_no = 1, front_picture, '') AS image_1,
       if(variant_no = 1, back_picture, '') AS image_2
FROM variants
