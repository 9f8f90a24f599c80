WITH fields AS (
    SELECT DISTINCT request_id, category_id, coalesce(gender, '') AS gender,
           list_transform([course, margin], lambda typed: regexp_replace(
               coalesce(typed, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g')) AS texts
    FROM export_request
), numbers AS (
    SELECT *, list_transform(texts, lambda typed: CASE
               WHEN regexp_full_match(typed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                    AND isfinite(TRY_CAST(typed AS DOUBLE)) THEN TRY_CAST(typed AS DOUBLE) END) AS parsed
    FROM fields
)
SELECT request_id, category_id, gender,
       if(texts[1] = '', 1, parsed[1]) AS course, if(texts[2] = '', 0, parsed[2]) AS margin,
       course IS NOT NULL AND margin IS NOT NULL AS accepted,
       accepted AND gender IN ('Мужской', 'Женский') AND course BETWEEN 0 AND 500 AND margin >= 0
           AS within_form
FROM numbers
