SELECT id, row_number() OVER (ORDER BY priority DESC, id) AS list_position,
       url, title, last_page, created_at, updated_at,
       coalesce(p.done, 0) AS done, coalesce(p.total, 0) AS total,
       coalesce(p.progress, 0) AS progress, coalesce(p.done > 0, false) AS exportable
FROM category LEFT JOIN (${category_progress}) p ON p.category_id = id
