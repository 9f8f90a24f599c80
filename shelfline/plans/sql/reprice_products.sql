WITH marked AS (
    SELECT id, price_cleaned,
           CASE WHEN contains(price_cleaned, '€') THEN 'EUR'
                WHEN contains(price_cleaned, 'руб.') THEN 'RUB'
                ELSE 'other' END AS source_currency
    FROM product
), amounts AS (
    SELECT *, TRY_CAST(regexp_extract(
               trim(price_cleaned, if(source_currency = 'EUR', '€', 'руб.')),
               '^[\t-\r\x85\pZ]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[\t-\r\x85\pZ]*\z', 1
           ) AS DOUBLE) AS amount
    FROM marked
)
SELECT id AS product_id, source_currency,
       if(source_currency = 'other', price_cleaned,
          TRY_CAST(ceil(amount * if(source_currency = 'EUR', 70, 1) + 500) AS BIGINT)::VARCHAR) AS price,
       price IS NULL AS unreadable
FROM amounts
