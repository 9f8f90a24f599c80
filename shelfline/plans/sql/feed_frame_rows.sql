WITH header AS (
    SELECT 'Наименование' AS name, 'Наименование артикула' AS sku_name, 'Код артикула' AS sku_code,
           'Валюта' AS currency, 'Цена' AS price, 'Доступен для заказа' AS orderable,
           'Зачеркнутая цена' AS compare_price, 'Закупочная цена' AS purchase_price,
           'В наличии' AS stock, 'Основной артикул' AS primary_sku,
           'В наличии @Склад в Москве' AS stock_moscow,
           'В наличии @Склад в Европе' AS stock_europe, 'Краткое описание' AS summary,
           'Описание' AS description, 'Наклейка' AS badge, 'Статус' AS status,
           'Тип товаров' AS product_type, 'Теги' AS tags, 'Облагается налогом' AS taxable,
           'Заголовок' AS title, 'META Keywords' AS meta_keywords,
           'META Description' AS meta_description, 'Ссылка на витрину' AS slug,
           'Адрес видео на YouTube или Vimeo' AS video_url,
           'Дополнительные параметры' AS extra_params, 'Производитель' AS manufacturer,
           'Бренд' AS brand, 'Подходящие модели автомобилей' AS vehicle_models, 'Вес' AS weight,
           'Страна происхождения' AS origin, 'Пол' AS gender, 'Цвет' AS color,
           'Материал' AS material, 'Материал подошвы' AS sole_material, 'Уровень' AS level,
           'Максимальный вес пользователя' AS max_user_weight, 'Размер' AS size,
           'Изображения' AS image_1, 'Изображения' AS image_2
), frame AS (
    SELECT 1 AS record_no, * FROM header
    UNION ALL BY NAME SELECT 2 AS record_no, '<Категория>' AS name, '<Ссылка на категорию>' AS slug
    UNION ALL BY NAME SELECT 3 AS record_no, '<Подкатегория>' AS name, '<Ссылка на подкатегорию>' AS slug
)
SELECT category_id, record_no, coalesce(COLUMNS(* EXCLUDE (category_id, record_no)), '')
FROM (SELECT id AS category_id, unnest(generate_series(1, 3)) AS record_no FROM category)
JOIN frame USING (record_no)
