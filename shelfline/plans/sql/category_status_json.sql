SELECT concat(
    '{"is_done":{',
    string_agg('"' || category_id || '":' || done, ',' ORDER BY category_id) FILTER (done > 0),
    '},"all":{',
    string_agg('"' || category_id || '":' || total, ',' ORDER BY category_id),
    '}}'
) AS status_json
FROM (${category_progress})
